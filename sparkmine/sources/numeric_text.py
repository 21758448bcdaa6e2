"""Read and write delimited text files with one vector per line and positional fields."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    col,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from sparkmine.functions.numbers import DECIMAL_PATTERN, all_finite
from sparkmine.sources.tables import write_output


class VectorScan(NamedTuple):
    """Parsed ``vectors`` (``features``, optional ``label``) and ``rejected`` lines (``file_name``, ``line``)."""

    vectors: DataFrame
    rejected: DataFrame


def _read_data_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Read non-blank lines. Uses the CSV source because only it can skip each file's header."""
    reader = spark.read.options(
        header=header, sep="\x1f", quote="", columnNameOfCorruptRecord="whole_line"
    )
    lines_df = reader.schema("line string, whole_line string").csv(path)
    return lines_df.selectExpr(
        "_metadata.file_name AS file_name", "coalesce(whole_line, line) AS line"
    )


def scan_vectors(
    spark: SparkSession,
    path: str,
    width: int,
    *,
    separator: str | None = ",",
    header: bool = False,
    label: bool = False,
    intercept: bool = False,
) -> VectorScan:
    """Parse lines of ``width`` finite numbers, followed by an integer class label if ``label`` is set.

    ``separator=None`` splits on runs of whitespace. ``header`` skips the first line of each
    file, and ``intercept`` prepends 1.0 to each vector. Malformed lines are returned in ``rejected``.
    """
    separator_pattern = (
        r"\s+" if separator is None else rf"\s*{re.escape(separator)}\s*"
    )
    is_well_formed = col("line").rlike(
        rf"\A\s*{DECIMAL_PATTERN}(?:{separator_pattern}{DECIMAL_PATTERN}){{{width + label - 1}}}+\s*\z"
    )
    numbers = regexp_extract_all("line", lit(DECIMAL_PATTERN), 0).cast("array<double>")
    lines_df = _read_data_lines(spark, path, header).withColumn("numbers", numbers)

    def is_valid_value(value: Column, index: Column) -> Column:
        return when(index < width, all_finite(value)).otherwise(
            value.try_cast("int").eqNullSafe(value)
        )

    is_valid = is_well_formed & array_min(transform("numbers", is_valid_value))
    features = F.slice("numbers", 1, width)
    columns = [
        (array_prepend(features, 1.0) if intercept else features).alias("features")
    ]
    if label:
        columns.append(get("numbers", width).try_cast("int").alias("label"))
    return VectorScan(
        lines_df.filter(is_valid).select(*columns),
        lines_df.filter(~is_valid).select("file_name", "line"),
    )


def scan_positional(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read headerless delimited text with the given schema. Unparseable fields are null."""
    return spark.read.csv(path, schema, sep=separator, nullValue="NA")


def write_positional(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    *,
    separator: str = ",",
    header: bool = False,
) -> None:
    """Write ``columns`` as delimited text, with nulls as ``NA``."""
    write_output(
        df.select(*columns), path, "csv", sep=separator, header=header, nullValue="NA"
    )
