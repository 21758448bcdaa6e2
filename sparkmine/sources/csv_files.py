"""Read and write CSV files with a header row and a declared schema."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from sparkmine.sources.filesystem import find_data_file, read_first_line, escape_glob
from sparkmine.sources.tables import write_output

NULL_MARKER = "\\N"
_CSV_OPTIONS = {"header": True, "escape": '"'}


def _infer_file_schema(
    spark: SparkSession,
    paths: Sequence[str],
    declared_schema: StructType,
    partition_cols: Sequence[str],
) -> StructType:
    """Reorder the declared schema to match the CSV header, treating undeclared columns as strings."""
    sample_files = [
        sample_file for path in paths if (sample_file := find_data_file(spark, path))
    ]
    if not sample_files:
        return declared_schema
    column_names = [
        *next(csv.reader([read_first_line(spark, sample_files[0])])),
        *partition_cols,
    ]
    if missing_cols := [
        name for name in declared_schema.names if name not in column_names
    ]:
        raise ValueError(
            f"{sample_files[0]} lacks the column(s) {', '.join(missing_cols)}"
        )
    return StructType(
        [
            (
                declared_schema[name]
                if name in declared_schema.names
                else StructField(name, StringType())
            )
            for name in column_names
        ]
    )


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    *,
    partition_by: Sequence[str] = (),
    strict: bool = True,
    path_column: str | None = None,
) -> DataFrame:
    r"""Read CSV files or folders, matching columns by name. ``\N`` and empty fields are read as null.

    A missing path or column raises immediately, while a file with a mismatched header fails
    the job at read time. Malformed rows also fail the job unless ``strict`` is False, in
    which case unparseable fields are null. ``partition_by`` lists the partition columns
    derived from ``name=value`` folders.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    declared_schema = StructType.fromDDL(schema)
    df = spark.read.csv(
        [escape_glob(path) for path in paths],
        _infer_file_schema(spark, paths, declared_schema, partition_by),
        nullValue=NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST" if strict else "PERMISSIVE",
        **_CSV_OPTIONS,
    )
    metadata_cols = (
        [col("_metadata.file_path").alias(path_column)] if path_column else []
    )
    return df.select(*declared_schema.names, *metadata_cols)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files readable by ``scan_csv``, with nulls as empty fields."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    write_output(df, path, "csv", partition_by, **whitespace_options, **_CSV_OPTIONS)
