"""Cluster runtime helpers for shared temporary storage, lineage truncation and partitioning."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmine.sources.filesystem import make_session_folder, remove_session_folder

MAX_CONCURRENT_JOBS = 8
ROWS_PER_TASK = 1 << 19

# Thread-local Spark property holding the enclosing ``temporary_storage`` folder. Propagated by ``run_concurrently``.
_TEMP_FOLDER_PROPERTY = "sparkmine.temporaryFolder"


def shared_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which is accessible to all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sparkmine-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    return make_session_folder(
        spark,
        spark.sparkContext.getLocalProperty(_TEMP_FOLDER_PROPERTY)
        or shared_root(spark),
    )


@contextmanager
def temporary_storage(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and materialized tables created inside the ``with`` block on exit."""
    folder = _create_temp_folder(spark)
    outer_folder = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_PROPERTY)
    spark.sparkContext.setLocalProperty(_TEMP_FOLDER_PROPERTY, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_TEMP_FOLDER_PROPERTY, outer_folder)
        remove_session_folder(spark, folder)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application exits."""
    return f"{_create_temp_folder(spark)}/{name}"


def _write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    materialized_df._own_folder = path
    return materialized_df


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    The result survives executor loss. Unlike ``checkpoint()``, a Parquet table also
    gives the planner accurate size statistics and allows column pruning downstream.
    It is deleted by ``release``, or otherwise when the application exits.
    """
    return _write_table(df, _create_temp_folder(df.sparkSession), partition_by)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = _create_temp_folder(spark)
    with temporary_storage(spark):
        return _write_table(compute(), path)


def bucket_count(spark: SparkSession, requested: int) -> int:
    """Return ``requested``, capped at the maximum number of buckets per table."""
    return min(requested, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def with_balanced_bucket_key(
    rows: DataFrame, index_col: str, num_indices: int, key: str
) -> DataFrame:
    """Add a ``key`` column that assigns ``index_col`` values below ``num_indices`` to buckets round-robin.

    The number of buckets comes from ``bucket_count``. Spark hashes the bucket key, so bucketing directly on the
    index would leave a third of the buckets empty and put several indices in others.
    """
    num_buckets = bucket_count(rows.sparkSession, num_indices)
    bucket_expr = f"pmod(hash(id), {num_buckets})"
    rank_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY id) - 1"
    candidates_df = rows.sparkSession.range(2 * num_indices + 20 * num_buckets)
    keys_df = candidates_df.selectExpr(
        f"({rank_expr}) * {num_buckets} + {bucket_expr} AS {index_col}", f"id AS {key}"
    ).where(f"{index_col} < {num_indices}")
    return rows.join(keys_df, index_col, "left").withColumn(
        key, expr(f"coalesce({key}, -1 - {index_col})")
    )


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Materialize ``df`` as a bucketed table, so joining or grouping it by ``key`` needs no shuffle.

    Each task writes one file per bucket it has rows for, so this works best for a small number of large rows,
    or for data whose partitioning already matches the buckets.
    """
    spark = df.sparkSession
    path = _create_temp_folder(spark)
    table_name = f"sparkmine_{uuid.uuid4().hex}"
    num_buckets = bucket_count(spark, num_buckets or shuffle_partitions(spark))
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    # Bucketing metadata is only available through the catalog. The scan retains it after the table is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    bucketed_df._own_folder = path
    return bucketed_df


def release(*dfs: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := vars(df).pop("_own_folder", None):
            remove_session_folder(df.sparkSession, path)


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for the duration of the ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files as soon as it finishes, for the duration of the ``with`` block.

    Otherwise they remain until the driver runs garbage collection, and accumulate in jobs with many materialized steps.
    """
    return sql_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        parallelism(spark),
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them into a few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *columns)


def repartition_for_aggregation(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Repartition roughly ``rows`` rows by ``columns`` before an aggregation with nearly one group per row.

    Spark would otherwise run a partial aggregation on each file split or join partition. Those are sized by
    compressed bytes, so their hash tables use many times that much memory while barely reducing the shuffle.
    """
    return df.repartition(
        max(math.ceil(rows / ROWS_PER_TASK), parallelism(df.sparkSession)), *columns
    )


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size the shuffle partitions inside the ``with`` block for a narrow table of ``rows`` rows.

    A fixed partition count, or the default 64 MB of compressed IDs per partition, gives each task millions of rows
    to sort or hash. This causes spills, which recur in every downstream step.
    """
    num_partitions = max(shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK))
    with (
        sql_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(num_partitions),
        ),
        sql_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"),
    ):
        yield


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as fitted weights or a training log."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
