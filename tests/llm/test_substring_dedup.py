from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np

from sparkmine.llm.queries import load_table, substring_dedup
from sparkmine.llm.substring_dedup import (
    GEAR_TABLE,
    MAX_CHUNK_BYTES,
    MIN_PASSAGE_BYTES,
    WINDOW_BYTES,
    split_into_content_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def rolling_hashes(data):
    hash_value, gear_table = 0, GEAR_TABLE.tolist()
    return [
        hash_value := ((hash_value << 1) + gear_table[byte]) % 2**32 for byte in data
    ]


def reference_chunk_boundaries(data):
    """Return boundary offsets: word starts with a low hash, plus the minima of each ``MAX_CHUNK_BYTES`` window."""
    scores = [0] * (len(data) + 1)
    for offset, hash_value in enumerate(rolling_hashes(data)[:-1], start=1):
        is_ineligible = offset < WINDOW_BYTES or data[offset] >> 6 == 0b10
        scores[offset] = (
            2**32 - 1
            if is_ineligible
            else hash_value // 2 + 2**31 * (data[offset - 1] > ord(" "))
        )
    boundaries = {offset for offset, score in enumerate(scores) if score < 2**28}
    for start in range(len(scores) - MAX_CHUNK_BYTES + 1):
        window = scores[start : start + MAX_CHUNK_BYTES]
        if (min_score := min(window)) >= 2**28:
            boundaries.update(
                offset
                for offset, score in enumerate(window, start)
                if score == min_score
            )
    return sorted(boundaries)


def reference_substring_dedup(documents):
    """Yield each document's ID, deduplicated text and removed spans. The input must be sorted by ID."""
    seen = Counter()
    for doc_id, text in documents:
        data, chunks = text.encode(), []
        for start, end in pairwise(reference_chunk_boundaries(data)):
            key = data[max(start - WINDOW_BYTES, 0) : end]
            chunks.append((seen[key] > 0, start, end))
            seen[key] += 1
        runs = [
            list(run)
            for is_duplicate, run in groupby(chunks, lambda chunk: chunk[0])
            if is_duplicate
        ]
        spans = [
            (run[0][1], run[-1][2])
            for run in runs
            if run[-1][2] - run[0][1] >= MIN_PASSAGE_BYTES
        ]
        for start, end in reversed(spans):
            data = data[:start] + data[end:]
        yield doc_id, data.decode(), spans


def test_vectorised_gear_hash_matches_rolling_hash():
    data = generate_text(100, 0).encode()
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == rolling_hashes(data)
    assert gear_hashes(np.frombuffer(data[:3], np.uint8)).tolist() == rolling_hashes(
        data[:3]
    )


def test_deduplicated_text_and_removed_spans_match_reference(spark, sample_folder):
    expected = list(
        reference_substring_dedup(
            collect_sorted_rows(
                load_table(spark, sample_folder, "documents"), "doc_id", "text"
            )
        )
    )
    assert (
        collect_sorted_rows(
            substring_dedup(spark, sample_folder), "doc_id", "text", "removed_spans"
        )
        == expected
    )
    assert sum(bool(text and spans) for _, text, spans in expected) > 10


def test_chunks_cover_text_and_insertion_only_changes_nearby_chunks(frame):
    text = generate_text(2000, 1)
    texts = [text, f"{text[:5000]} inserted {text[5000:]}", "short", text]
    chunks = defaultdict(list)
    df = frame(DOCUMENT_SCHEMA, make_documents(texts)).coalesce(1)
    for doc_id, *chunk in collect_sorted_rows(
        split_into_content_chunks(df), "doc_id", "start", "end", "digest"
    ):
        chunks[doc_id].append(tuple(chunk))

    starts, ends, digests = zip(*chunks[0])
    assert (*starts, len(text.encode())) == (0, *ends)
    assert (
        max(np.subtract(ends, starts)) <= MAX_CHUNK_BYTES
        and len(set(np.subtract(ends, starts))) > 20
    )
    assert chunks[3] == chunks[0]
    assert 0 < len(set(digests) - {digest for *_, digest in chunks[1]}) < 8


def test_keeps_only_first_occurrence_of_repeated_passages(cluttered):
    passages = [generate_text(51, f"passage {index}") for index in range(40)]
    cjk_passage = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FFF, 200))
    )
    texts_with_passages = [
        f"{generate_text(index + copy, f'before {copy} {index}')} {passage} {generate_text(30, f'after {copy} {index}')}"
        for copy in range(3)
        for index, passage in enumerate([*passages, cjk_passage])
    ]
    text_with_repeat = (
        f"{generate_text(80, 'twice')} and again {generate_text(80, 'twice')}"
    )
    texts_with_footer = [
        f"{generate_text(60, f'page {index}')}\nA short footer that many pages share."
        for index in range(5)
    ]
    rows = make_edge_case_documents() + make_documents(
        [*texts_with_passages, text_with_repeat, *texts_with_footer], first_id=1000
    )
    df = cluttered(rows)
    result = remove_repeated_passages(df).collect()

    assert len(result) == len(rows) and list(result[0].document.asDict()) == df.columns
    result_by_id = {row.document.doc_id: row for row in result}
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 8) and text:
            remaining = bytearray(text.encode())
            for start, end in reversed(result_by_id[doc_id].removed_spans):
                del remaining[start:end]
            assert result_by_id[doc_id].document.text == remaining.decode()
    for index, passage in enumerate([*passages, cjk_passage]):
        first, *duplicates = (
            result_by_id[1000 + index + copy * 41] for copy in range(3)
        )
        assert (
            first.document.text == texts_with_passages[index]
            and first.repeated_bytes > 0
        )
        assert all(
            len(passage.encode()) - 160
            <= row.removed_bytes
            <= len(passage.encode()) + 20
            for row in duplicates
        )
    assert result_by_id[1123].document.text.count(generate_text(80, "twice")) == 1
    assert all(
        result_by_id[doc_id].removed_bytes == 0
        for doc_id in (*range(10, 40), -5, 7, 8, 58, *range(1124, 1129))
    )
    assert (
        result_by_id[40].document.text,
        result_by_id[41].document.text,
        result_by_id[59].document.text,
    ) == (None, "", "")
    null_id_texts = {row.document.text for row in result if row.document.doc_id is None}
    assert null_id_texts == {None, "", generate_text(75, "nameless")}


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_passages(frame(DOCUMENT_SCHEMA, [])).isEmpty()
