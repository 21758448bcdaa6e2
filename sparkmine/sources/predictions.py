"""Read and write per-fold prediction files, whose names encode the target, fold and validation score."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, substring_index

from sparkmine.functions.classes import class_column_names
from sparkmine.functions.numbers import UNSIGNED_DECIMAL_PATTERN
from sparkmine.functions.text import decode_uri_path
from sparkmine.operators.joins import union_all
from sparkmine.runtime import scratch_folder, create_local_df
from sparkmine.sources.csv_files import scan_csv, write_csv
from sparkmine.sources.filesystem import (
    base_name,
    exists,
    glob,
    is_file,
    is_write_complete,
)
from sparkmine.sources.listings import copy_files

# Number of classes per target. If a file name matches both targets, the one listed last takes precedence.
TARGETS = {"age": 10, "gender": 2}

_TEST_FILE_PATTERN = rf"\Asubmission_test_({'|'.join(TARGETS)})_([0-9])_({UNSIGNED_DECIMAL_PATTERN})\.csv\z"
_DEV_FILE_PATTERN = rf"\Asubmission_dev_({'|'.join(TARGETS)})_([0-9])\.csv\z"


def prediction_file_name(target: str, fold: int, score: float) -> str:
    """Return the file name for a fold's predictions on the unlabelled users."""
    return f"submission_test_{target}_{fold}_{score:.5f}.csv"


def parse_target(file_name: str) -> str | None:
    """Extract the target from a test prediction file name, or return None for any other file."""
    return next(
        (
            target
            for target in reversed(TARGETS)
            if f"submission_test_{target}" in file_name
        ),
        None,
    )


def write_predictions(
    df: DataFrame, folder: str, target: str, fold: int, score: float
) -> None:
    """Write each user's 1-based predicted class and class probabilities, rounded to four decimal places."""
    probability_exprs = [
        f"cast({name} AS decimal(5, 4)) AS {name}"
        for name in class_column_names(target, TARGETS[target])
    ]
    output_df = df.selectExpr(
        "user_id", f"predicted_{target} AS predict_{target}", *probability_exprs
    )
    write_csv(output_df, f"{folder}/{prediction_file_name(target, fold, score)}")


def _entry_name(path_col: str) -> Column:
    """Extract the file name from a path column, using the parent folder name for Spark part files."""
    return decode_uri_path(
        substring_index(regexp_replace(path_col, r"/part-[^/]*\z", ""), "/", -1)
    )


def read_predictions(
    spark: SparkSession, target_by_path: Mapping[str, str]
) -> DataFrame:
    """Union prediction files into a DataFrame of ``user_id``, ``file_name`` and both targets' probabilities."""
    dfs = []
    for target, num_classes in TARGETS.items():
        schema = ", ".join(
            [
                "user_id bigint",
                *(f"{name} double" for name in class_column_names(target, num_classes)),
            ]
        )
        if paths := [path for path in target_by_path if target_by_path[path] == target]:
            df = scan_csv(spark, paths, schema, strict=False, path_column="file_name")
            dfs.append(
                df.filter("user_id IS NOT NULL").withColumn(
                    "file_name", _entry_name("file_name")
                )
            )
        else:
            dfs.append(create_local_df(spark, [], f"{schema}, file_name string"))
    return union_all(dfs)


def scan_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test prediction files in ``folder``, skipping unrelated files and incomplete writes.

    Spark ignores files whose names start with an underscore or a dot, so those are read from temporary copies.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"input is missing: {folder}")
    candidates = {
        path: parse_target(base_name(path)) for path in glob(spark, folder, "*")
    }
    target_by_path = {
        path: target
        for path, target in candidates.items()
        if target and is_write_complete(spark, path)
    }
    hidden_paths = [
        path
        for path in target_by_path
        if base_name(path).startswith(("_", ".")) and is_file(spark, path)
    ]
    copy_paths = {
        path: f"{scratch_folder(spark, base_name(path))}/part-0"
        for path in hidden_paths
    }
    copy_files(spark, copy_paths)
    return read_predictions(
        spark,
        {copy_paths.get(path, path): target for path, target in target_by_path.items()},
    )


def _with_name_parts(
    df: DataFrame, pattern: str, column_types: Mapping[str, str]
) -> DataFrame:
    columns = {
        name: regexp_extract("file_name", pattern, group_index).try_cast(
            column_types[name]
        )
        for group_index, name in enumerate(column_types, 1)
    }
    return df.filter(col("file_name").rlike(pattern)).withColumns(columns)


def filter_test_predictions(df: DataFrame) -> DataFrame:
    """Keep rows from ``submission_test_TARGET_FOLD_SCORE.csv`` files and add target, fold and score columns."""
    return _with_name_parts(
        df, _TEST_FILE_PATTERN, {"target": "string", "fold": "int", "score": "double"}
    )


def filter_dev_predictions(df: DataFrame) -> DataFrame:
    """Keep rows from ``submission_dev_TARGET_FOLD.csv`` files and add target and fold columns."""
    return _with_name_parts(df, _DEV_FILE_PATTERN, {"target": "string", "fold": "int"})
