"""Cross-validation fold assignment that is independent of input row order and file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from sparkmine.operators.ordering import with_global_index


def round_robin_folds(
    df: DataFrame, order_by: Sequence[Column | str], num_folds: int
) -> DataFrame:
    """Add ``fold``: the row's 0-based rank modulo ``num_folds``."""
    if num_folds < 2:
        raise ValueError(f"need at least two folds, not {num_folds}")
    return with_global_index(df, order_by, "fold").withColumn(
        "fold", (col("fold") % num_folds).cast("int")
    )


def stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a randomized, stratified ``fold``. Fold sizes differ by at most one, within each class and overall.

    Rows are sorted by class, then by a seeded hash of ``key``, and assigned to folds
    round-robin.
    """
    return round_robin_folds(
        df, [col(label_col), xxhash64(lit(seed), key), col(key)], num_folds
    )
