"""Ranking, running aggregates and top-N selection that avoid processing a whole table or key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import ByteType, IntegerType, ShortType

from sparkmine.operators.joins import lookup_join
from sparkmine.runtime import materialize

# A 32-bit sort column is split into at most 2**18 slices of 2**14 values each.
SLICE_BITS = 14
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


class RunningAggregate(NamedTuple):
    """Specification of a per-key window aggregate over ``value``.

    ``rows`` selects the window frame: up to and including the current row (``through``),
    preceding rows only (``before``), or every row of the key (``all``).
    """

    function: Literal["sum", "min", "max"]
    value: Column
    rows: Literal["through", "before", "all"] = "through"


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row index sorted by ``order_by``, which must define a total order.

    Rows are range-partitioned, then sorted and numbered per partition; only partition counts are collected.
    The numbered rows are materialized because recomputing them could sample different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _row",
        )
    )
    partition_sizes = dict(numbered_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return numbered_df.withColumn(output_col, partition_offset + col("_row")).drop(
        "_range", "_row"
    )


def _with_slice_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, a bucket id that is non-decreasing in each key's sort order and spans a bounded number of its rows."""
    if len(order_by) == 1 and isinstance(
        df.schema[order_by[0]].dataType, (ByteType, ShortType, IntegerType)
    ):
        return df.withColumn("_slice", shiftright(order_by[0], SLICE_BITS))
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates ordered by ``order_by``, which must be unique within each key.

    Equivalent to a window partitioned by ``keys``, computed as a parallel prefix scan. Large keys are split
    into slices that are scanned in parallel, then combined with the totals of the preceding slices.
    """
    input_cols = {name: f"_input_{name}" for name in aggregates}
    sliced_df = _with_slice_ids(df, keys, order_by).withColumns(
        {input_cols[name]: aggregates[name].value for name in input_cols}
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)

    total_exprs = []
    carry_exprs = []
    local_exprs = {}
    combined_exprs = {}
    for name, (function, _, frame) in aggregates.items():
        agg_expr = _AGGREGATES[function](input_cols[name])
        carry_col = f"_carry_{name}"
        last_slice = Window.unboundedFollowing if frame == "all" else -1
        total_exprs.append(agg_expr.alias(input_cols[name]))
        carry_exprs.append(
            agg_expr.over(
                key_window.rowsBetween(Window.unboundedPreceding, last_slice)
            ).alias(carry_col)
        )
        combined_exprs[name] = col(carry_col)
        if frame != "all":
            last_row = Window.currentRow if frame == "through" else -1
            local_exprs[name] = agg_expr.over(
                slice_window.rowsBetween(Window.unboundedPreceding, last_row)
            )
            combined_exprs[name] = _COMBINERS[function](col(carry_col), col(name))

    carry_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*total_exprs)
        .select(*keys, "_slice", *carry_exprs)
    )
    carry_df = carry_df.dropna(
        how="all", subset=[f"_carry_{name}" for name in aggregates]
    )
    joined_df = lookup_join(
        sliced_df.withColumns(local_exprs), carry_df, [*keys, "_slice"]
    )
    return joined_df.withColumns(combined_exprs).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based rank per key, ordered by ``order_by``, which must be unique within each key."""
    if not keys:
        return with_global_index(df, order_by, output_col)
    return with_running_aggregates(
        df, keys, order_by, {output_col: RunningAggregate("sum", lit(1))}
    ).withColumn(output_col, col(output_col) - 1)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 0-based ``position``.

    Spark pushes small rank limits down to the map side, so a hot key shuffles at most ``n``
    rows per task. Larger limits fall back to the slice-based ``with_rank``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, keys, order_by, "position").filter(col("position") < n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_n_df = df.withColumn("position", row_number).filter(col("position") <= n)
    return top_n_df.withColumn("position", col("position") - 1)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_number", row_number).filter("_number = 1").drop("_number")
