"""Shared helpers for reading documents, materializing intermediate results and filtering on operator output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from sparkmine.operators.ordering import dedup_first
from sparkmine.runtime import materialize, materialize_result, sql_setting

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
# A key is at most 41 bytes, so this caps the broadcast at roughly 50 MB.
MAX_BROADCAST_KEYS = 500_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def _document_key_columns(documents: DataFrame) -> list[Column]:
    return [
        documents["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    ]


def texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, any ``extra_cols`` and a sanitized, non-null ``text``."""
    return documents.select(
        *_document_key_columns(documents),
        *extra_cols,
        sanitize_text(documents["text"]).alias("text"),
    )


def document_key() -> Column:
    """Combine ``doc_id`` and ``text_hash`` into a non-null join key that avoids skew from duplicate texts."""
    return concat_ws(":", *DOCUMENT_KEY_COLUMNS)


def left_join_on_document_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two DataFrames on ``doc_id`` and ``text_hash``, treating null ids as equal."""
    keyed_right = right.withColumn("document_key", document_key()).drop(
        *DOCUMENT_KEY_COLUMNS
    )
    return (
        left.withColumn("document_key", document_key())
        .join(keyed_right, "document_key", "left")
        .drop("document_key")
    )


def _join_document_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to ``keys``, broadcasting up to ``MAX_BROADCAST_KEYS`` and shuffling both sides beyond that."""
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return documents.join(
        keys, concat_ws(":", *_document_key_columns(documents)) == keys["key"], how
    )


def drop_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove the documents whose key appears in ``excluded``, a set of rows from an operator's result."""
    return _join_document_keys(
        documents,
        store(excluded.select(document_key().alias("key")).distinct()),
        "left_anti",
    )


def filter_and_deduplicate(
    documents: DataFrame, decisions: DataFrame, keep_col: str
) -> DataFrame:
    """Keep one document per id and text where ``keep_col`` is true in ``decisions``, which has one row per input row.

    Only rows with a duplicate id and text go through deduplication. Ties are broken by a hash of the
    non-text columns, so the result is deterministic.
    """
    agg_exprs = bool_or(keep_col).alias("wanted"), count("*").alias("rows")
    flagged_keys = store(
        decisions.groupBy(document_key().alias("key"))
        .agg(*agg_exprs)
        .filter("NOT wanted OR rows > 1")
    )
    unique_docs = _join_document_keys(
        documents, flagged_keys.select("key"), "left_anti"
    )
    if flagged_keys.filter("wanted").isEmpty():
        return unique_docs
    non_text_cols = struct(
        *(
            documents[f"`{name.replace('`', '``')}`"]
            for name in documents.columns
            if name != "text"
        )
    )
    duplicate_docs = _join_document_keys(
        documents, flagged_keys.filter("wanted").select("key"), "left_semi"
    ).select(
        concat_ws(":", *_document_key_columns(documents)).alias("key"),
        xxhash64(non_text_cols.cast("string")).alias("tie"),
        struct("*").alias("row"),
    )
    return unique_docs.union(
        dedup_first(duplicate_docs, ["key"], ["tie"]).select("row.*")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files, which are no longer needed."""
    with sql_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as ``store`` does, and drop the intermediate tables it created."""
    with sql_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_result(spark, compute)
