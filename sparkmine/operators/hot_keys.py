"""Data skew handling: separate hot keys from ordinary keys so that each gets its own query plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sparkmine.operators.joins import lookup_join
from sparkmine.runtime import (
    materialize,
    materialize_bucketed,
    create_local_df,
    repartition_by,
)

HOT_KEY_ROWS = 50_000
_MAX_LISTED_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups (None if there are none)."""
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > limit)
        .select(*keys)
    )
    collected_keys = hot_keys_df.take(_MAX_LISTED_KEYS + 1)
    if not collected_keys:
        return df, None
    if not keys:
        return df.limit(0), df
    if len(collected_keys) <= _MAX_LISTED_KEYS:
        hot_keys_df = create_local_df(
            df.sparkSession, collected_keys, hot_keys_df.schema.toDDL()
        )
    else:
        hot_keys_df = materialize(hot_keys_df)
    return lookup_join(df, hot_keys_df, keys, "left_anti"), lookup_join(
        df, hot_keys_df, keys, "left_semi"
    )


@dataclass(frozen=True)
class HotKeySplit:
    """A DataFrame split by key frequency: ``ordinary`` keys have at most ``limit`` rows, ``hot`` keys have more."""

    key: str
    limit: int
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, limit: int = HOT_KEY_ROWS) -> HotKeySplit:
        """Split ``df`` by row count per key. Counting reads only the key column, so call this before any join."""
        return cls(key, limit, *split_hot_keys(df, [key], limit))

    def transform(self, func: Transform) -> HotKeySplit:
        """Apply a transformation that adds no rows, such as a projection or a lookup join, to both parts."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def stored(self) -> HotKeySplit:
        """Materialize the ordinary rows bucketed by key, so that later ``per_key`` calls do not shuffle them."""
        return replace(
            self,
            ordinary=materialize_bucketed(
                repartition_by(self.ordinary, self.key), self.key
            ),
        )

    def per_key(
        self, compute: Transform, compute_hot: Transform | None = None
    ) -> DataFrame:
        """Apply ``compute``, which must process each key independently, with one shuffle for all ordinary keys.

        Once those rows are partitioned by key, no distinct, window or aggregate in ``compute`` shuffles
        them again. Hot keys stay distributed across partitions; pass ``compute_hot`` to handle them if
        ``compute`` would collect a key's rows in memory.
        """
        result = compute(repartition_by(self.ordinary, self.key))
        return (
            result
            if self.hot is None
            else result.unionByName((compute_hot or compute)(self.hot))
        )
