"""Queries that run each operator with its production settings, given a Spark session and a folder of tables.

The folder contains the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables, each as ``NAME.parquet``.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright

from sparkmine.llm.decontamination import find_benchmark_overlap
from sparkmine.llm.deleted_interpolation import score_with_deleted_interpolation
from sparkmine.llm.licenses import scan_licenses
from sparkmine.llm.line_dedup import remove_common_lines
from sparkmine.llm.page_archives import read_archive_inventory, archive_pages
from sparkmine.llm.perplexity_filter import classify_by_perplexity
from sparkmine.llm.prefix_trie import build_prefix_trie
from sparkmine.llm.quality_rules import classify_by_quality
from sparkmine.llm.sentence_pieces import encode_pieces
from sparkmine.llm.simhash import simhash_groups
from sparkmine.llm.substring_dedup import remove_repeated_passages
from sparkmine.llm.token_files import TokenFiles, write_token_files
from sparkmine.runtime import scratch_folder
from sparkmine.sources.tables import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
# The ids of duplicate conversations are serialized in chunks of at most 2**12 ids.
_ID_BITS_PER_PIECE = 12


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def resolve_tokenizer_path(name: str, tokenizer_folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back the inventory entry for each page."""
    archive_folder = scratch_folder(spark, "archives")
    archive_pages(load_table(spark, folder, "pages"), archive_folder)
    return read_archive_inventory(spark, archive_folder)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(load_table(spark, folder, "documents")).drop("text_hash")


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_folder)
    return encode_pieces(
        load_table(spark, folder, "documents"), model_path, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and classification, using good, non-toxic documents as the trusted set."""
    labels_df = load_table(spark, folder, "labels")
    trusted_df = labels_df.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    low_quality_df = labels_df.filter("quality = 0")
    return classify_by_perplexity(
        load_table(spark, folder, "documents"), trusted_df, low_quality_df
    ).drop("text_hash")


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, quality flags and robust distance from its language and source group."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    classified_df = classify_by_quality(load_table(spark, folder, "documents"))
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, plus the removed spans and byte counts."""
    return remove_repeated_passages(
        load_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.*",
        "removed_bytes > 0 AS changed",
        "removed_bytes",
        "repeated_bytes",
        "removed_spans",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_with_deleted_interpolation(
        load_table(spark, folder, "documents"), expr("crc32(string(doc_id)) % 10 != 0")
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id and size of its near-duplicate group."""
    groups_df = simhash_groups(load_table(spark, folder, "documents"))
    fingerprint_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups_df.selectExpr(
        "doc_id", fingerprint_expr, "component_id", "group_size"
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4"))
            for ids in batch["token_ids"]
        ]
        columns = {
            "n_tokens": batch["token_ids"].value_lengths().cast(pa.int64()),
            "ids_crc32": checksums,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"], **columns}
        )


def packed_token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents to packed token files and read back each document's offset, length and checksum."""
    output_folder = scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_folder)
    write_token_files(
        load_table(spark, folder, "documents"), output_folder, tokenizer_path, end_id=0
    )
    tokens_df = TokenFiles(output_folder).documents(spark)
    return tokens_df.mapInArrow(
        _compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap_df = find_benchmark_overlap(
        load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark")
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
    )
    return overlap_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    return remove_common_lines(
        load_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(coalesce(document.text, ''), 256) AS kept_sha256",
    )


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each node's comma-joined id chunks. Chunks must be sorted and are hashed incrementally."""

    def hash_chunks(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, chunk in chunks:
            hasher.update(b"," + chunk)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for output_rows in batched(
        ((node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))),
        10_000,
    ):
        yield pa.record_batch(list(zip(*output_rows)), ["node", "ends_sha256"])


def build_trie_report(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return each trie node's statistics and a digest of the sorted ids of the conversations that end there."""
    trie = build_prefix_trie(turns, members)
    ids_col = expr(
        "binary(concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS array<string>))) AS ids"
    )
    chunks_df = trie.ends.groupBy(
        "node", shiftright("conv_id", _ID_BITS_PER_PIECE).alias("piece")
    ).agg(ids_col)
    sorted_df = chunks_df.repartition("node").sortWithinPartitions("node", "piece")
    digests_df = sorted_df.mapInArrow(
        _compute_node_digests, "node binary, ends_sha256 string"
    )
    stat_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    ends_digest_expr = "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
    return trie.nodes.join(digests_df.hint("merge"), "node", "left").selectExpr(
        *stat_cols, ends_digest_expr
    )
