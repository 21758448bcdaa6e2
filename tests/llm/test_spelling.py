"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from sparkmine.llm.spelling import (
    choose_pivots,
    extract_words,
    find_single_edit_pairs,
    group_spelling_variants,
)
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_rows_equal, collect_sorted_rows


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_groups(words, min_length, min_count, min_ratio):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= min_count and len(word or "") >= min_length
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


@pytest.mark.parametrize(("grams", "count"), [(3, 2), (5, 3), (7, 2)])
def test_pivots_are_minimum_weight_disjoint_grams(grams, count):
    rng = np.random.default_rng(grams)
    starts = np.argsort(rng.random((200, 9)))[:, :grams]
    weights = rng.integers(1, 20, (200, grams))
    for row_starts, row_weights, pivots in zip(
        starts, weights, choose_pivots(starts, weights, count)
    ):
        weight_by_start = dict(zip(row_starts, row_weights))
        disjoint = [
            combo
            for combo in combinations(sorted(row_starts), count)
            if all(b - a > 1 for a, b in pairwise(combo))
        ]
        assert tuple(pivots) in disjoint
        assert sum(map(weight_by_start.get, pivots)) == min(
            sum(map(weight_by_start.get, combo)) for combo in disjoint
        )


def test_finds_all_pairs_with_repeated_bigrams_and_frequency_ties(
    frame, many_partitions
):
    rng = random.Random(1)
    words = {
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    }
    words |= {"".join(rng.choices("aé😀\n", k=rng.randint(4, 6))) for _ in range(700)}
    pairs_df = find_single_edit_pairs(
        frame("word string, n bigint", [(word, 1) for word in words]), tile_rows=8
    )
    assert collect_sorted_rows(pairs_df, "word", "near") == sorted(
        pair for pair in product(words, words) if is_one_edit_apart(*pair)
    )


def test_grouping_breaks_ties_and_resolves_variant_chains(cluttered):
    chain_counts = {"a" * length: 2 ** (length - 5) for length in range(6, 13)}
    tied_counts = {"kalomi": 2, "kalomé": 9, "kalomz": 9, "kalomir": 3}
    edge_case_counts = {
        "x" * 3000: 4,
        "x" * 1500 + "y" + "x" * 1500: 2,
        "lonely": 2,
        "kalom": 50,
        "kalomo": 1,
        "": 9,
        None: 9,
    }
    words = list(Counter(chain_counts | tied_counts | edge_case_counts).elements())
    result = group_spelling_variants(
        cluttered([(word,) for word in words], "word string"), min_count=2, min_ratio=2
    )
    assert_rows_equal(result, brute_force_groups(words, 6, 2, 2))
    forms = {row.word: (row.form, row.root) for row in result.collect()}
    assert forms["a" * 6] == ("a" * 7, "a" * 12) and forms["kalomi"] == (
        "kalomz",
        "kalomz",
    )
    assert forms["kalomir"] == (None, "kalomir")


def test_extracts_words_from_edge_case_documents(cluttered):
    rows = make_edge_case_documents()
    words = [
        (doc_id, word)
        for doc_id, text, *_ in rows
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]
    assert_rows_equal(
        extract_words(cluttered(rows), 3),
        [
            (doc_id, word.encode().lower().decode())
            for doc_id, word in words
            if word[2:]
        ],
    )


def test_handles_empty_input_and_rejects_invalid_parameters(frame):
    assert group_spelling_variants(frame("word string", [])).isEmpty()
    for kwargs in ({"min_length": 3}, {"min_ratio": 1}):
        with pytest.raises(ValueError, match="at least 4"):
            group_spelling_variants(frame("word string", []), **kwargs)
