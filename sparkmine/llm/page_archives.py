"""Write and read web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from sparkmine.llm.documents import store
from sparkmine.llm.warc_source import read_warc, write_warc
from sparkmine.operators.joins import lookup_join

MIN_REVISIT_BYTES = 100
# Reading a record costs far more than its size suggests, so partitions are kept small.
_PARTITION_BYTES = 16 << 20
# The WARC profile URI for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _generate_record_id(*key_cols: str) -> Column:
    """Generate a deterministic, name-based UUID so that task retries produce the same record ids."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is a ``response`` and the
    rest are ``revisit`` records that refer to it. Rows that tie for that id are all responses, and null ids sort last.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored. Duplicate
    rows share a record id. Pages are never split or truncated, and empty input gives a directory with no archives.
    ``captured_at`` defaults to the current time.
    """
    pages_df = pages.select(
        pages["page_id"].cast("bigint"),
        make_valid_utf8(
            coalesce(pages["url"].cast("string"), lit("about:blank"))
        ).alias("target_uri"),
        coalesce(pages["html"].cast("binary"), lit(b"")).alias("payload"),
    )
    pages_df = pages_df.withColumn(
        "payload_digest", concat(lit("sha256:"), sha2("payload", 256))
    )
    pages_df = pages_df.withColumn(
        "record_id", _generate_record_id("page_id", "target_uri", "payload_digest")
    )
    first_record = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "record_id", "target_uri")
    )
    by_digest = pages_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    originals = store(
        by_digest.agg(
            first_record.alias("original"), count("*").alias("copies")
        ).filter("copies > 1")
    )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    records = pages_df.join(originals, "payload_digest", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        "target_uri",
        "page_id",
        "payload_digest",
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, col("original.target_uri")).alias("refers_to_target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Sizes and SHA-256 digests are computed from the stored payloads. For a revisit, only the headers are read: its size
    and digest come from the original response, whose ``page_id`` is in ``refers_to``. All three are null if that
    response is missing.
    """

    def read_records(record_type: str, schema: str) -> DataFrame:
        schema = f"record_type string, page_id bigint, {schema}"
        predicate = col("record_type") == record_type
        return read_warc(
            spark, path, schema, predicate, maxPartitionBytes=_PARTITION_BYTES
        )

    payload_stats = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    responses = store(
        read_records("response", "record_id string, payload binary")
        .withColumns(payload_stats)
        .drop("payload")
    )
    response_lookup = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_stats
    ).distinct()
    revisits = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    inventory = responses.unionByName(
        lookup_join(revisits, response_lookup, "record_id"), allowMissingColumns=True
    )
    return inventory.select("page_id", *payload_stats, "record_type", "refers_to")
