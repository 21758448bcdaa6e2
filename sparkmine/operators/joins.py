"""Union helpers and skew-resistant joins for tables with hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from sparkmine.runtime import repartition_by

STREAM_SALTS = 8
TILE_ROWS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and drop duplicate rows."""
    return union_all(dfs).distinct()


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed fact table to a dimension table with one or a few rows per key.

    Spark broadcasts the dimension if it is small enough, and otherwise splits each skewed
    partition of ``fact_df`` across tasks. The join is null-safe, matching ``groupBy`` semantics.
    This also forces a shuffle on both sides, which skew join optimization requires: a plain
    join would reuse the partitioning of a dimension that was just aggregated by its key.
    Stateful streams run without adaptive query execution, so their keys are salted instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_exprs = {f"_lookup_{key}": f"`{key}`" for key in keys}
    dim_df = dim_df.withColumnsRenamed(dict(zip(keys, join_exprs)))
    if fact_df.isStreaming:
        dim_df = dim_df.withColumn(
            "_lookup_salt", F.expr(f"explode(sequence(0, {STREAM_SALTS - 1}))")
        )
        join_exprs["_lookup_salt"] = (
            f"pmod(hash({', '.join(f'`{name}`' for name in fact_df.columns)}), {STREAM_SALTS})"
        )
    condition = " AND ".join(
        f"{expr} <=> `{name}`" for name, expr in join_exprs.items()
    )
    return fact_df.join(dim_df, F.expr(condition), how).drop(*join_exprs)


def attach_features(
    entities_df: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Left join feature columns onto an entity table, replacing existing columns with the same names."""
    feature_cols = [name for name in features_df.columns if name not in keys]
    joined_df = entities_df.drop(*feature_cols).join(features_df, list(keys), "left")
    return joined_df if fill is None else joined_df.fillna(fill, feature_cols)


def attach_labels(
    df: DataFrame, labels_df: DataFrame, key: str, label_col: str = "label"
) -> DataFrame:
    """Inner join ``labels_df`` onto ``df``, replacing any existing label column."""
    return lookup_join(
        df.drop(label_col), labels_df.select(key, label_col), key, "inner"
    )


def split_by_ids(
    df: DataFrame, id_lists_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each row once per id list containing its key, with the list's other columns (such as its role)."""
    return lookup_join(df, id_lists_df.distinct(), keys, "inner")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two tables whose keys may be skewed on both sides.

    Each side of a hot key is salted into hash buckets (bands) of about ``tile_rows`` rows. Each pair
    of bands (a tile) is joined separately, so a task processes at most about ``tile_rows`` squared
    pairs per key. Other keys are joined as usual. With no keys, this is a tiled cross join.
    """
    tagged_keys_df = left.select(*keys, F.expr("true AS _left")).unionByName(
        right.select(*keys, F.expr("false AS _left"))
    )
    band_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(_left) / {tile_rows}) AS _left_bands"),
        F.expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _right_bands"),
    )
    tile_keys = [*keys, "_left_band", "_right_band"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        if keys:
            with_counts_df = lookup_join(
                df, band_counts_df.filter("_left_bands > 1 OR _right_bands > 1"), keys
            )
        else:
            with_counts_df = df.withColumns(
                {
                    name: band_counts_df.select(name).scalar()
                    for name in band_counts_df.columns
                }
            )
        replicated_df = with_counts_df.select(
            *df.columns,
            pmod(xxhash64(*df.columns), F.expr(f"greatest(_{side}_bands, 1)")).alias(
                f"_{side}_band"
            ),
            F.expr(
                f"explode(sequence(0L, greatest(_{other_side}_bands, 1) - 1)) AS _{other_side}_band"
            ),
        )
        return repartition_by(replicated_df, *tile_keys)

    joined_df = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left").hint("merge"), tile_keys
    )
    return joined_df.drop("_left_band", "_right_band")
