"""Near-duplicate detection with SimHash fingerprints and covering LSH, which has no false negatives.

In the covering family of Pagh (2016), each bit position is assigned a non-zero vector of ``radius + 1`` bits,
and each such vector ``v`` defines a mask of the positions whose vector has an odd dot product with ``v``.
The vectors of up to ``radius`` differing positions cannot span the space, so some ``v`` is orthogonal to
all of them. Its mask excludes every differing bit, so the two fingerprints collide in that hash table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, isnull, struct

from sparkmine.llm.batches import (
    iter_byte_slices,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from sparkmine.llm.documents import DOCUMENT_KEY_COLUMNS, store, texts
from sparkmine.llm.words import spaced_words
from sparkmine.operators.graphs import connected_components, label_components
from sparkmine.operators.joins import lookup_join
from sparkmine.runtime import release, repartition_by

SHINGLE_SEED = 42
# The number of hash tables doubles with each additional bit of radius.
MAX_RADIUS = 8
TILE_ROWS = 1024
_SLICE_BYTES = 1 << 19


def _hash_shingles(
    words: pa.ListArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined shingle and the shingle count of each text."""
    data, word_starts = flatten_strings(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    offsets = words.offsets.to_numpy()
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_words + 1, np.sign(lengths))
    starts = concat_ranges(offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    shingles = iter_byte_slices(data, word_starts[starts], word_starts[ends] - 1)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(starts),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of hashes. Each sum counts a low and a high bit at once."""
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    thresholds = (counts[non_empty] // 2).astype(np.uint64)
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in range(32):
        sums = np.add.reduceat((hashes >> bit) & (1 << 32 | 1), starts)
        low = (sums & 0xFFFFFFFF) > thresholds
        high = (sums >> 32) > thresholds
        fingerprints[non_empty] |= (high.astype(np.uint64) << 32 | low) << bit
    return fingerprints.view(np.int64)


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` of each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts, and
    a tied bit is 0. A text shorter than ``shingle_words`` is a single shingle; a text without words hashes to 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            fingerprints = _majority_bits(
                *_hash_shingles(spaced_words(batch["text"]), shingle_words)
            )
            yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return texts(documents).mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks, each with about 32 bits set, such that some mask excludes any ``radius`` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS} bits")
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(np.random.default_rng(0).permutation(vectors), 64)
    return (
        np.packbits(np.bitwise_count(vectors[:, None] & position_vectors) & 1)
        .view(np.int64)
        .tolist()
    )


def _build_bucket_tiles(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Group fingerprints into tiles of at most about ``2 * tile_rows``, so that every colliding pair shares a tile.

    Oversized buckets are hash-partitioned, and each pair of partitions forms one tile.
    """
    masks = ", ".join(f"{mask}L" for mask in covering_masks(radius))
    entries = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    entries = entries.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    collision_buckets = entries.groupBy("bucket").count().filter("count > 1")
    collision_buckets = store(
        collision_buckets.selectExpr("bucket", f"ceil(count / {tile_rows}) AS parts")
    )
    replicated = entries.join(collision_buckets, "bucket").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "fingerprint",
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
    )
    return (
        repartition_by(tiles, "tile")
        .groupBy("tile")
        .agg(collect_list("fingerprint").alias("members"))
        .drop("tile")
    )


def _emit_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and emit a spanning forest of the matches in each batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        bits = members.view(np.uint64)
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < tile_ends[left]]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            src = roots[node_indices[matches]]
            dst = roots[node_indices[matches + offset]]
            if (src != dst).any():
                roots = label_components(len(nodes), src, dst)[roots]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def hamming_components(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add a connected ``component`` label, linking rows whose ``fingerprint`` is within Hamming distance ``radius``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    distinct = store(fingerprints.select("fingerprint").distinct())
    tiles = _build_bucket_tiles(
        repartition_by(distinct, "fingerprint"), radius, tile_rows
    )
    components = connected_components(
        tiles.mapInArrow(partial(_emit_spanning_edges, radius), "a bigint, b bigint")
    )
    release(distinct)
    labelled = lookup_join(
        fingerprints, components.toDF("fingerprint", "component"), "fingerprint"
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate rows by transitively linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size`` and ``representative``, which flags the document with that id.

    All texts without words form one group. Null ids sort last, so ``component_id`` is null only if every
    id in the group is null. Ties on the smallest id are broken by the lowest text hash; all duplicates
    of the representative row are flagged.
    """
    fingerprints = store(simhash_fingerprints(documents, shingle_words))
    labelled = store(hamming_components(fingerprints, radius, tile_rows))
    release(fingerprints)
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    groups = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, "component").select(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        sort_key.eqNullSafe(col("first")).alias("representative"),
    )
