"""Read and write training logs as rows keyed by experiment, run and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    monotonically_increasing_id,
    regexp_extract,
    split,
    translate,
)

from sparkmine.operators.ordering import with_rank
from sparkmine.sources.tables import write_output

LINE_KEY = ("experiment_id", "run_no", "line_no")


def write_numbered_lines(lines_df: DataFrame, path: str) -> None:
    """Write log lines as text, each prefixed with its tab-separated experiment ID, run number and line number."""
    formatted_line = concat_ws("\t", *LINE_KEY, translate("line", "\n", "\r"))
    write_output(lines_df.select(formatted_line), path, "text", lineSep="\n")


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_numbered_lines``, skipping lines without the three numeric key fields."""
    parts_df = spark.read.text(path, lineSep="\n").select(
        split("value", "\t", 4).alias("parts")
    )
    return parts_df.selectExpr(
        "try_cast(get(parts, 0) AS bigint) AS experiment_id",
        "try_cast(get(parts, 1) AS int) AS run_no",
        "try_cast(get(parts, 2) AS int) AS line_no",
        "get(parts, 3) AS line",
    ).dropna(subset=list(LINE_KEY))


def scan_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain-text logs stored as ``EXPERIMENT/RUN.log`` and assign 1-based line numbers.

    Large files are read in splits, so lines are ordered by split offset, then by position within the split.
    """
    path_pattern = r"/([0-9]{1,18})/([0-9]{1,9})\.log\z"
    lines_df = spark.read.text(f"{folder}/*/*.log", lineSep="\n").select(
        regexp_extract("_metadata.file_path", path_pattern, 1)
        .try_cast("bigint")
        .alias("experiment_id"),
        regexp_extract("_metadata.file_path", path_pattern, 2)
        .try_cast("int")
        .alias("run_no"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("turn"),
        col("value").alias("line"),
    )
    ranked_df = with_rank(
        lines_df.dropna(), ["experiment_id", "run_no"], ["split", "turn"], "place"
    )
    return ranked_df.selectExpr(
        "experiment_id", "run_no", "int(place + 1) AS line_no", "line"
    )
