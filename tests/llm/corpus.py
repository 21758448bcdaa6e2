"""Small test corpora with edge-case rows. All texts, including the malformed ones, are synthetic."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "on", "ül", "pe", "dor", "in"]
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One TWO",
    "  two  spaces   and more ",
    "ÉCOLE école İstanbul ß",
    "no break   em　 space\u0085 next \x1c separator",
    "nul\x00 byte and � replacement",
    "▁marker ▁ inside▁▁ text ▁",
    "<s> </s> <unk>  <|endoftext|> \n <|endoftext|>x",
    "it's \n\n  we'll  'd 123 4.5\r\n",
    "漢字だけの文章" * 40,
    "😀 emoji 👩‍👩‍👧 family",
    "a " * 300,
    "x" * 3000,
    " " * 100 + "indented",
]


def generate_text(num_words, seed):
    """Generate lines of random synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [14, 1, 1])[0]
        for _ in range(num_words)
    ).strip()


def make_documents(texts, first_id=0):
    """Build ``DOCUMENT_SCHEMA`` rows with consecutive IDs."""
    return [(first_id + index, text, "en", "web") for index, text in enumerate(texts)]


def make_edge_case_documents():
    """Build rows covering regular texts and edge cases.

    Includes ``EDGE_CASE_TEXTS``, a very long text, duplicate texts, rows and IDs, and nulls in every column.
    """
    regular_texts = [generate_text(60 + 7 * seed, seed) for seed in range(30)]
    return [
        *make_documents(
            [
                *regular_texts,
                *EDGE_CASE_TEXTS,
                generate_text(60_000, "long"),
                regular_texts[3],
                regular_texts[4].upper(),
            ],
            first_id=10,
        ),
        (-5, generate_text(70, "negative"), None, None),
        (7, generate_text(80, "repeated"), "de", None),
        (7, generate_text(80, "repeated"), "de", None),
        (8, generate_text(90, "first of one id"), None, "news"),
        (8, generate_text(90, "second of one id"), "de", "news"),
        (None, generate_text(75, "nameless"), "en", "web"),
        (None, regular_texts[5], "en", "web"),
        (None, None, None, None),
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return split_words((text or "").translate(_LOWERCASE_TABLE))


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWERCASE_TABLE)
    )


def extract_ngrams(text, order):
    """Return the padded n-grams of length ``order`` ending at each word and at the end-of-text token."""
    tokens = [*["<start of text>"] * (order - 1), *lower_words(text), "<end of text>"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]
