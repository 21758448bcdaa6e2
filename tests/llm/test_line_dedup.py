import re
from collections import defaultdict

import pytest

from sparkmine.llm.line_dedup import remove_common_lines
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

# Synthetic boilerplate lines.
FOOTER = "Subscribe to our Newsletter for weekly updates and offers"
ACCENTED_LINE = "ÉCOLE Normale: tous les droits sont réservés à l'éditeur"


def reference_line_dedup(rows, min_documents, min_length, keep_last):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_drop(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        is_kept = keep_last and doc_id == max(doc_ids - {None}, default=None)
        return (
            len(normalize(line)) >= min_length
            and len(doc_ids) >= min_documents
            and not is_kept
        )

    for doc_id, text, *_ in rows:
        lines = [(line, should_drop(doc_id, line)) for line in (text or "").split("\n")]
        dropped_positions = [
            position for position, (_, is_dropped) in enumerate(lines) if is_dropped
        ]
        yield doc_id, (
            "\n".join(line for line, is_dropped in lines if not is_dropped)
            if dropped_positions
            else text
        ), len(lines), dropped_positions


@pytest.mark.parametrize("settings", [(5, 40, True), (2, 0, False)])
def test_matches_reference_implementation(cluttered, many_partitions, settings):
    variants = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f"{FOOTER}\x0b\x0c",
        f" {FOOTER}",
        ACCENTED_LINE,
        ACCENTED_LINE.lower(),
    ]
    pages = [
        f"{variants[seed % 6]}\n{generate_text(30, seed)}\n\n{variants[seed % 4]}\n"
        for seed in range(26)
    ]
    edge_cases = ["é" * 39 + "\n" + "😀" * 40] * 5 + [
        FOOTER,
        "\n".join([FOOTER, "short"] * 20_000),
    ]
    rows = [
        *make_edge_case_documents(),
        *make_documents(edge_cases + pages, first_id=1000),
        (None, FOOTER, None, None),
    ]
    result_df = remove_common_lines(cluttered(rows), *settings)
    actual_df = result_df.select(
        "document.doc_id", "document.text", "n_lines", "dropped_lines"
    )
    assert_rows_equal(actual_df, reference_line_dedup(rows, *settings))
    assert result_df.select("document.*").dtypes == cluttered([]).dtypes
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_threshold_counts_distinct_documents_not_rows_or_lines(frame):
    rows = make_documents([f"{FOOTER}\nown\n{FOOTER}"] * 4)
    assert (
        remove_common_lines(frame(DOCUMENT_SCHEMA, rows * 3))
        .where("size(dropped_lines) > 0")
        .isEmpty()
    )
    result_df = remove_common_lines(
        frame(DOCUMENT_SCHEMA, [*rows, (-1, FOOTER, None, None)])
    )
    assert [
        text
        for _, text in collect_sorted_rows(
            result_df, "document.doc_id", "document.text"
        )
    ] == ["", *["own"] * 3, rows[3][1]]


def test_handles_empty_input(frame):
    assert remove_common_lines(frame(DOCUMENT_SCHEMA, [])).isEmpty()
