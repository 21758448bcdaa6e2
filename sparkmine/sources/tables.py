"""Schemas and readers for the Parquet input tables, and writers for output and staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmine.runtime import parallelism
from sparkmine.sources.filesystem import find_non_spark_entry


def _double_columns_ddl(prefix: str, count: int) -> str:
    return ", ".join(f"{prefix}{index} double" for index in range(count))


SCHEMAS = {
    "click_log": "user_id bigint, time int, creative_id bigint, click_times int, subset string, arrival_day int",
    "ad_catalog": (
        "creative_id bigint, ad_id bigint, product_id string, product_category int, "
        "advertiser_id bigint, industry string"
    ),
    "user_labels": "user_id bigint, age int, gender int",
    "token_vectors": "field string, token string, vocab_id bigint, vector array<float>",
    "fold_predictions": f"user_id bigint, file_name string, {_double_columns_ddl('age_', 10)}, {_double_columns_ddl('gender_', 2)}",
    "churn_features": (
        "user_id bigint, feature_set string, fold int, label int, interval_length double, first_interval int, "
        f"last_interval int, {_double_columns_ddl('basic_', 8)}, {_double_columns_ddl('diff_', 4)}, {_double_columns_ddl('infl_', 3)}"
    ),
    "churn_labels": "user_id bigint, label int",
    "churn_folds": "user_id bigint, fold int, subset string",
    "specimens": (
        f"specimen_id bigint, site_id bigint, subset string, x double, y double, {_double_columns_ddl('m', 4)}, label int"
    ),
    "training_logs": "experiment_id bigint, run_no int, line_no int, line string",
    "image_files": "file_id bigint, folder string, file_name string, content binary",
    "model_weights": "tensor string, shape array<int>, weights array<float>",
    "documents": "doc_id bigint, text string, lang string, source string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` for tables whose rows are expensive to process: if the scan has fewer
    partitions than there are cores, it is repartitioned to use all of them.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if spread and df.rdd.getNumPartitions() < parallelism(spark):
        return df.repartition(parallelism(spark))
    return df


def write_output(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write job output, overwriting any previous run and adding a ``_SUCCESS`` marker on completion.

    If ``path`` contains anything other than Spark output, raise ``FileExistsError`` and leave it unchanged.
    """
    if non_spark_entry := find_non_spark_entry(df.sparkSession, path):
        raise FileExistsError(
            f"refusing to replace {path}: {non_spark_entry} is not the output of an earlier run"
        )
    options |= {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.save(path, file_format, "overwrite", list(partition_by) or None, **options)


def stage_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write ``df`` as a Parquet staging table and return a DataFrame that reads it back."""
    write_output(df, path, partition_by=partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], append: bool = False
) -> None:
    """Overwrite or append to the partitions present in ``df``, leaving all other partitions unchanged."""
    writer = df.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("append" if append else "overwrite").partitionBy(*partition_by).parquet(
        path
    )
