"""Parquet source and exactly-once sink shared by the streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkmine.runtime import sql_setting, temporary_storage
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.upsert_table import ROWS_PER_FILE, UpsertTable

MAX_BYTES_PER_BATCH = 16 << 30
BATCHES_PER_SNAPSHOT = 20

# The default state store keeps several versions of all state on the heap. These RocksDB stores share one bounded cache.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# A query copies the session config on startup, so concurrent starts must not interleave their overrides.
_START_LOCK = threading.Lock()


def parquet_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``source`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(source)
    )


@dataclass(frozen=True)
class TableStream:
    """A stream that upserts changed rows into ``output/table`` and checkpoints to ``output/checkpoint``.

    The batch ID is used as the table version, so replaying a micro-batch after a restart is
    idempotent. ``convert`` transforms each batch into rows that match ``schema``.
    """

    changes: DataFrame
    output: str
    keys: Sequence[str]
    schema: str | StructType | None = None
    convert: Callable[[DataFrame], DataFrame] | None = None
    rows_per_file: int = ROWS_PER_FILE

    @property
    def table(self) -> UpsertTable:
        """The output table."""
        schema = self.schema or self.changes.schema
        return UpsertTable(
            self.changes.sparkSession,
            f"{self.output}/table",
            schema,
            self.keys,
            self.rows_per_file,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.versions():
            # A replayed batch must still be fully evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with temporary_storage(batch_df.sparkSession):
                self.table.upsert(
                    self.convert(batch_df) if self.convert else batch_df, batch_id
                )
        self.table.compact(BATCHES_PER_SNAPSHOT)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="1 minute"``.

        State grows with the input, so RocksDB is used regardless of the session default. A query resuming
        from an existing checkpoint keeps its original state store provider.
        """
        writer = self.changes.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        with _START_LOCK, ExitStack() as stack:
            for key, value in ROCKSDB_STATE_SETTINGS.items():
                stack.enter_context(sql_setting(self.changes.sparkSession, key, value))
            return writer.foreachBatch(self._apply).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


class PolledTableStream(TableStream):
    """A ``TableStream`` for Python data sources, where Spark's ``availableNow`` trigger runs only one micro-batch."""

    def catch_up(self) -> DataFrame:
        query = self.start(processingTime="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.table.read()
