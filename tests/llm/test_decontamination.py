import math

import pytest

from sparkmine.llm.decontamination import find_benchmark_overlap
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    alphanumeric_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{index}" for index in range(25))
# Synthetic benchmark items.
ITEMS = [
    (10, QUESTION),
    (9, QUESTION[:60]),
    (9, QUESTION[:60]),
    (3, "Short item, five words long"),
    (4, "ONE"),
    (5, "two spaces"),
    (6, "a " * 12),
    (7, "?!"),
    (8, None),
    (None, "this item has lost its id"),
]


def brute_force_hits(text, min_containment):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, alphanumeric_words(item_text)) for item_id, item_text in ITEMS
    ):
        if set(item_words).isdisjoint(words):
            continue
        for window in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, 1))
        ):
            width = min(3, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + i : start + i + width] == window[i : i + width]
                    for i in offsets
                )
                if num_matches >= math.ceil(len(offsets) * min_containment):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("min_containment", [1.0, 0.6])
def test_overlap_matches_sliding_window_reference(
    cluttered, configure, min_containment
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    question_words = QUESTION.split()
    overlapping_texts = [
        QUESTION.upper().replace(" ", " -\n"),
        f"{generate_text(30, 1)} {' '.join(question_words[5:15])} {generate_text(30, 2)} {' '.join(question_words[12:])}",
        " ".join(question_words[:9]),
        " ".join(question_words[9:18]),
        " ".join(reversed(question_words)),
        QUESTION.replace("q7", "other").replace("q16", "other"),
        "This item has lost its id: short ITEM five words long",
        "short item five words",
    ]
    rows = make_edge_case_documents() + make_documents(overlapping_texts, first_id=1000)
    benchmark_df = cluttered(ITEMS, ITEM_SCHEMA)
    overlap_df = find_benchmark_overlap(
        cluttered(rows).coalesce(2), benchmark_df, min_containment=min_containment
    )
    expected = [
        (doc_id, *brute_force_hits(text, min_containment)) for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        overlap_df.select("doc_id", "n_words", "n_hit", "items", "contaminated"),
        expected,
    )


def test_handles_empty_documents_or_benchmark(frame):
    assert find_benchmark_overlap(
        frame(DOCUMENT_SCHEMA, []), frame(ITEM_SCHEMA, ITEMS)
    ).isEmpty()
    overlap_df = find_benchmark_overlap(
        frame(DOCUMENT_SCHEMA, make_documents([QUESTION])), frame(ITEM_SCHEMA, [])
    )
    assert_rows_equal(
        overlap_df.select("n_words", "hit_spans", "items", "contaminated"),
        [(25, [], [], False)],
    )
