"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, tagged with their positions in the window. A document
span that contains ``t`` of a window's ``n`` shingles must contain at least one of any ``n - t + 1`` of them,
so only that prefix of the window's rarest shingles is joined with the corpus. Length and position filters
then determine a single window-sized candidate span, which is verified by exact word comparison.

This is a regular distributed join, so there is no limit on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from sparkmine.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from sparkmine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    store,
    texts,
    sanitize_text,
    left_join_on_document_key,
)
from sparkmine.llm.expressions import merge_adjacent_spans, span, total_span_length
from sparkmine.llm.key_filter import BloomFilter
from sparkmine.llm.words import EncodedWords, alphanumeric_words, iter_word_blocks
from sparkmine.operators.joins import lookup_join
from sparkmine.runtime import release

_ITEM_BLOCK_BYTES = 1 << 18
_PROBES_PER_BATCH = 1 << 15
_PROBE_SCHEMA = "doc_id bigint, text_hash bigint, n_words bigint, shingle bigint, position int, lead int, nearby array<string>"


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding window of each item: ``item_id``, ``words``, shingle ``width`` and shingle keys."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, words in iter_word_blocks(
            batches, alphanumeric_words, _ITEM_BLOCK_BYTES
        ):
            window_counts = np.maximum(
                words.lengths - window_words + 1, np.sign(words.lengths)
            )
            item_indices = np.repeat(np.arange(items.num_rows), window_counts)
            starts = concat_ranges(words.offsets[:-1], window_counts)
            window_sizes = np.minimum(words.lengths, window_words)[item_indices]
            widths = np.minimum(window_sizes, shingle_words)
            shingle_counts = window_sizes - widths + 1
            keys_by_width = np.stack(words.shingle_keys(shingle_words))
            keys = keys_by_width[
                np.repeat(widths - 1, shingle_counts),
                concat_ranges(starts, shingle_counts),
            ]
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_indices),
                    "words": words.excerpts(starts, window_sizes),
                    "width": widths.astype(np.int32),
                    "shingles": to_list_array(keys, lengths_to_offsets(shingle_counts)),
                }
            )

    items = benchmark.select(
        benchmark["item_id"].cast("string"),
        sanitize_text(benchmark["text"]).alias("text"),
    )
    return items.mapInArrow(
        extract_windows,
        "item_id string, words array<string>, width int, shingles array<bigint>",
    )


@dataclass(frozen=True)
class _CorpusScanner:
    """Scans the corpus for candidate shingles, i.e. those that pass the Bloom filter ``wanted``.

    ``reach`` maps each shingle width in use to the maximum number of words a window extends on either side.
    """

    wanted: BloomFilter
    reach: dict[int, int]

    def _hits(
        self, words: EncodedWords
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate shingles as (width, keys, positions in the block, row indices)."""
        keys_by_width = words.shingle_keys(max(self.reach, default=1))
        for width in self.reach:
            candidates = self.wanted.passing(keys_by_width[width - 1])
            for block_positions in np.split(
                candidates, range(_PROBES_PER_BATCH, len(candidates), _PROBES_PER_BATCH)
            ):
                row_indices = (
                    np.searchsorted(words.offsets, block_positions, "right") - 1
                )
                in_bounds = block_positions + width <= words.offsets[row_indices + 1]
                yield width, keys_by_width[width - 1][
                    block_positions[in_bounds]
                ], block_positions[in_bounds], row_indices[in_bounds]

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial occurrence counts of the candidate shingles in each block."""
        for _, words in iter_word_blocks(batches, alphanumeric_words):
            for _, keys, _, _ in self._hits(words):
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)),
                    ["shingle", "occurrences"],
                )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one null-shingle row per document, and one row per candidate with its context in ``nearby``."""
        for rows, words in iter_word_blocks(batches, alphanumeric_words):
            rows = rows.append_column("n_words", pa.array(words.lengths))
            column_names = [*rows.schema.names, "shingle", "position", "lead", "nearby"]
            probe_types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            yield pa.record_batch(
                [
                    *rows.columns,
                    *(pa.nulls(rows.num_rows, dtype) for dtype in probe_types),
                ],
                column_names,
            )
            for width, keys, block_positions, row_indices in self._hits(words):
                doc_positions = (block_positions - words.offsets[row_indices]).astype(
                    np.int32
                )
                lookbehind = np.minimum(doc_positions, self.reach[width])
                lookahead = np.minimum(
                    words.offsets[row_indices + 1] - block_positions,
                    width + self.reach[width],
                )
                context = words.excerpts(
                    block_positions - lookbehind, lookbehind + lookahead
                )
                yield pa.record_batch(
                    [
                        *rows.take(row_indices).columns,
                        keys,
                        doc_positions,
                        lookbehind,
                        context,
                    ],
                    column_names,
                )


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each distinct window's rarest shingles and their ``place`` in it. A match must contain at least one."""
    distinct_windows = windows.drop("item_id").distinct()
    shingles = distinct_windows.select(
        "words", "width", posexplode("shingles").alias("place", "shingle")
    )
    sort_key = struct(
        coalesce("occurrences", lit(0)).alias("occurrences"), "shingle", "place"
    )
    by_window = lookup_join(shingles, frequencies, "shingle").groupBy("words", "width")
    by_window = by_window.agg(sort_array(collect_list(sort_key)).alias("ordered"))
    with_threshold = by_window.withColumn(
        "required", ceil(size("ordered") * min_containment - 1e-9).cast("int")
    )
    prefix_expr = "inline(slice(ordered, 1, size(ordered) - required + 1))"
    return (
        with_threshold.selectExpr("words", "width", "required", prefix_expr)
        .filter("occurrences > 0")
        .drop("occurrences")
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the windows that match each document, with the word offset at which each match starts."""
    candidates = probes.join(prefixes, "shingle").withColumn(
        "start", col("position") - col("place")
    )
    in_bounds = candidates.filter(
        "n_words >= size(words) AND start BETWEEN 0 AND n_words - size(words)"
    )
    match_expr = (
        "slice(nearby, greatest(lead - place, 0) + i, width) = slice(words, i, width)"
    )
    match_count_expr = (
        f"size(filter(sequence(1, size(words) - width + 1), i -> {match_expr}))"
    )
    return in_bounds.filter(f"{match_count_expr} >= required").select(
        *DOCUMENT_KEY_COLUMNS, "start", "words"
    )


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Search each document for windows of ``window_words`` words from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    a window forms a single window, and an item with no words forms none. A window matches when at least the
    fraction ``min_containment`` of its shingles appear at their expected positions. The default requires an
    exact match; values below 1 allow word substitutions.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_spans`` (word offsets), ``n_hit`` (words in those spans),
    ``items`` (matched item ids, as sorted strings) and ``contaminated``. Null text has no words.
    Duplicate items are listed once; an item with a null id contributes to ``hit_spans`` but is not listed.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    corpus = texts(documents)
    shingle_words = min(shingle_words, window_words)
    windows = store(_build_benchmark_windows(benchmark, window_words, shingle_words))
    context_by_width = dict(
        windows.groupBy("width").agg(F.max(size("words") - col("width"))).collect()
    )

    count_scanner = _CorpusScanner(
        BloomFilter(windows.selectExpr("explode(shingles) AS shingle"), "shingle"),
        context_by_width,
    )
    partial_counts = corpus.mapInArrow(
        count_scanner.counts, "shingle bigint, occurrences bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )
    prefixes = store(_select_prefix_shingles(windows, frequencies, min_containment))
    probes = store(
        corpus.mapInArrow(
            _CorpusScanner(BloomFilter(prefixes, "shingle"), context_by_width).probes,
            _PROBE_SCHEMA,
        )
    )
    matches = store(_verify_candidates(probes, prefixes))
    release(prefixes)

    hit_words = matches.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "explode(sequence(start, start + size(words) - 1)) AS word",
    )
    spans = merge_adjacent_spans(
        transform(collect_set("word"), lambda position: span(position, position + 1))
    )
    hits = hit_words.groupBy(*DOCUMENT_KEY_COLUMNS).agg(spans.alias("hit_spans"))
    window_items = windows.select("words", "item_id").distinct()
    matched_items = lookup_join(
        matches.drop("start").distinct(), window_items, "words", "inner"
    )
    items_by_doc = matched_items.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("items")
    )

    result = probes.filter("shingle IS NULL").select(*DOCUMENT_KEY_COLUMNS, "n_words")
    result = left_join_on_document_key(
        left_join_on_document_key(result, hits), items_by_doc
    )
    result = result.withColumns(
        {name: coalesce(name, array()) for name in ("hit_spans", "items")}
    )
    return result.withColumns(
        {
            "n_hit": total_span_length(col("hit_spans")),
            "contaminated": size("hit_spans") > 0,
        }
    )
