"""Remove repeated passages using content-defined chunking.

Each text is split wherever its Gear rolling hash is low. Chunk boundaries depend only on nearby bytes,
so a passage produces the same chunks regardless of its position, and an insertion changes only
the chunks near it. Chunks are deduplicated by digest across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from sparkmine.llm.batches import (
    iter_byte_slices,
    flatten_strings,
    concat_ranges,
    split_batches_by_size,
)
from sparkmine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    store,
    texts,
    left_join_on_document_key,
)
from sparkmine.llm.expressions import (
    bind_once,
    merge_adjacent_spans,
    span,
    total_span_length,
)
from sparkmine.llm.words import hash_keys
from sparkmine.runtime import release

MAX_CHUNK_BYTES = 64
MIN_PASSAGE_BYTES = 128
# The 32-bit hash shifts by one bit per byte, so it depends only on the last 32 bytes.
WINDOW_BYTES = 32
# One pseudo-random number per byte value.
GEAR_TABLE = hash_keys(bytes([value]) for value in range(256)).astype(np.uint32)
# A position's score is its 31-bit hash, penalized inside a word and set to the maximum where splitting is not allowed.
_INSIDE_WORD = np.uint32(1 << 31)
_BARRED = np.uint32((1 << 32) - 1)
# On average, one in eight word starts has a hash whose top three bits are zero.
_BOUNDARY_HASH_THRESHOLD = 1 << 28
_SLICE_BYTES = 1 << 18
_MAX_DOC_ID = (1 << 63) - 1
_CHUNK_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, digest bigint, again boolean"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling the window five times."""
    hashes = GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _sliding_window_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, max_chunk_bytes: int
) -> np.ndarray:
    """Return the chunk start offsets in the concatenated texts, followed by the end offset of the last chunk.

    Boundaries fall at word starts whose rolling hash is below the threshold. Any window of ``max_chunk_bytes``
    without one is split at its lowest hash: at a word start if possible, otherwise between two characters.
    """
    scores = np.zeros(len(data) + 1, np.uint32)
    scores[1:] = (gear_hashes(data) >> 1) | (data > ord(" ")) * _INSIDE_WORD
    # Never split inside a UTF-8 character, or while the hash window still overlaps the previous text.
    scores[:-1] |= (data >> 6 == 0b10) * _BARRED
    scores[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), WINDOW_BYTES))] = (
        _BARRED
    )
    scores[offsets] = 0
    window_minima = _sliding_window_reduce(
        np.minimum, np.pad(scores, max_chunk_bytes - 1), max_chunk_bytes
    )
    return np.flatnonzero(
        (scores < _BOUNDARY_HASH_THRESHOLD)
        | (scores == _sliding_window_reduce(np.maximum, window_minima, max_chunk_bytes))
    )


def _emit_chunk_rows(
    max_chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _SLICE_BYTES):
        data, offsets = flatten_strings(batch["text"])
        boundaries = _find_chunk_boundaries(data, offsets, max_chunk_bytes)
        starts, ends = boundaries[:-1], boundaries[1:]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        digests = hash_keys(
            iter_byte_slices(
                data, np.maximum(starts - WINDOW_BYTES, offsets[row_indices]), ends
            )
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
                "digest": digests,
                "again": pd.Index(digests + row_indices).duplicated(),
            }
        )


def split_into_content_chunks(
    documents: DataFrame, max_chunk_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``text_hash``, ``start`` and ``end`` in UTF-8 bytes, and ``digest``.

    The digest includes the hash window preceding the chunk, so a common phrase in a different context
    is not treated as a duplicate. ``again`` flags a digest that occurs earlier in the same text.
    """
    if max_chunk_bytes < WINDOW_BYTES + 4:
        raise ValueError(f"chunks must be allowed at least {WINDOW_BYTES + 4} bytes")
    return texts(documents).mapInArrow(
        partial(_emit_chunk_rows, max_chunk_bytes), _CHUNK_SCHEMA
    )


def find_repeated_passages(
    documents: DataFrame,
    min_passage_bytes: int = MIN_PASSAGE_BYTES,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and two arrays of byte spans for each document with repeated passages.

    ``repeated_spans`` are runs of at least ``min_passage_bytes`` whose chunks all occur more than once.
    ``removed_spans`` are such runs whose chunks all occur earlier, under a smaller id or in the same text.
    """

    def collect_passages(condition: Column) -> Column:
        runs = merge_adjacent_spans(
            collect_set(when(condition, span(col("start"), col("end"))))
        )
        return F.filter(
            runs, lambda run: run["end"] - run["start"] >= min_passage_bytes
        )

    chunks = store(split_into_content_chunks(documents, max_chunk_bytes))
    sort_key = coalesce("doc_id", lit(_MAX_DOC_ID))
    owners = chunks.groupBy("digest").agg(
        F.min(sort_key).alias("owner"), count("*").alias("copies")
    )
    owners = store(owners.where("copies > 1").drop("copies"))
    is_later_copy = col("again") | (sort_key > col("owner"))
    spans = [
        collect_passages(lit(True)).alias("repeated_spans"),
        collect_passages(is_later_copy).alias("removed_spans"),
    ]
    passages = store(
        chunks.join(owners, "digest")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*spans)
        .where("size(repeated_spans) > 0")
    )
    release(chunks, owners)
    return passages


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans, which must be sorted, from ``text``."""

    def concat_kept_segments(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return concat_ws("", segments)

    return bind_once(text.cast("binary"), concat_kept_segments)


def remove_repeated_passages(
    documents: DataFrame,
    min_passage_bytes: int = MIN_PASSAGE_BYTES,
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from every row, keeping the first occurrence of each chunk.

    Returns ``document``, a struct of the input columns with the updated ``text``; ``removed_spans``, as byte
    offsets into the original text; their total length ``removed_bytes``; and ``repeated_bytes``, which also
    includes first occurrences.

    A duplicate of at least ``min_passage_bytes + 2 * max_chunk_bytes + WINDOW_BYTES`` bytes (about 45 words by
    default) is always removed, though a few words may remain at either end. Null and empty texts are unchanged,
    and an exact duplicate becomes empty. Rows tied for the smallest id all keep the passage, and null ids sort last.
    """
    passages = find_repeated_passages(documents, min_passage_bytes, max_chunk_bytes)
    joined = left_join_on_document_key(
        texts(documents, struct("*").alias("document")).drop("text"), passages
    )
    removed, repeated = (
        coalesce(name, array()) for name in ("removed_spans", "repeated_spans")
    )
    original_text = col("document.text").cast("string")
    deduplicated_text = when(
        size(removed) > 0, _remove_spans(make_valid_utf8(original_text), removed)
    ).otherwise(original_text)
    return joined.select(
        col("document").withField("text", deduplicated_text).alias("document"),
        removed.alias("removed_spans"),
        total_span_length(removed).alias("removed_bytes"),
        total_span_length(repeated).alias("repeated_bytes"),
    )
