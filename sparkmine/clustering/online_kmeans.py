"""Online k-means (MacQueen, 1967), with one model per key.

Each point updates a centroid before the next is read, so a key must be processed sequentially. Each task
vectorizes across its keys, processing one point per key per step. Hot keys are streamed in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from sparkmine.clustering.kmeans import validate_initial_centroids
from sparkmine.functions.arrays import to_arrow, to_numpy
from sparkmine.functions.numbers import TIE_TOLERANCE
from sparkmine.operators.hot_keys import split_hot_keys
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.operators.ordering import top_n_per_key
from sparkmine.runtime import materialize, repartition_by

MAX_BUFFERED_POINTS = 50_000

_MODEL_SCHEMA = "struct<centroids: array<array<double>>, counts: array<bigint>, moves: array<double>, passes: int>"


@dataclass(frozen=True)
class _KeyedModelState:
    """Model state for a batch of keys: centroids, their point counts and latest shifts, and completed passes."""

    centroids: np.ndarray
    counts: np.ndarray
    moves: np.ndarray
    passes: np.ndarray

    @classmethod
    def of(cls, column: pa.StructArray) -> _KeyedModelState:
        centroids, *other_fields = column.flatten()
        counts, moves, passes = (to_numpy(values).copy() for values in other_fields)
        return cls(
            to_numpy(centroids.flatten()).reshape(*counts.shape, -1).copy(),
            counts,
            moves,
            passes,
        )

    def column(self) -> pa.StructArray:
        num_keys, k, num_dimensions = self.centroids.shape
        flat_centroids = to_arrow(self.centroids.reshape(-1, num_dimensions))
        centroids = pa.ListArray.from_arrays(
            np.arange(num_keys + 1, dtype=np.int32) * k, flat_centroids
        )
        other_fields = map(to_arrow, (self.counts, self.moves, self.passes))
        return pa.StructArray.from_arrays([centroids, *other_fields], list(vars(self)))


@dataclass(frozen=True)
class _SequentialUpdater:
    """Run online k-means passes per key. With ``fill_empty``, an empty cluster is seeded with the next point."""

    epsilon: float
    max_passes: int
    fill_empty: bool = False

    def absorb(
        self,
        state: _KeyedModelState,
        active_keys: np.ndarray,
        points: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Update the nearest centroid in place for each point of ``active_keys``, in order.

        Returns the cluster assigned to each point, or -1 for points of other keys.
        """
        offsets = np.cumsum(lengths) - lengths
        clusters = np.full(len(points), -1, np.int32)
        for step in range(lengths[active_keys].max(initial=0)):
            active_keys = active_keys[lengths[active_keys] > step]
            row_indices = offsets[active_keys] + step
            deltas = points[row_indices, None] - state.centroids[active_keys]
            distances = np.sqrt(np.vecdot(deltas, deltas))
            if self.fill_empty:
                distances[state.counts[active_keys] == 0] = -1
            clusters[row_indices] = nearest = (
                distances <= distances.min(axis=1)[:, None] + TIE_TOLERANCE
            ).argmax(axis=1)
            state.counts[active_keys, nearest] += 1
            shifts = (
                deltas[np.arange(len(active_keys)), nearest]
                / state.counts[active_keys, nearest, None]
            )
            state.centroids[active_keys, nearest] += shifts
            state.moves[active_keys, nearest] = np.abs(shifts).sum(axis=1)
        return clusters

    def settled(self, state: _KeyedModelState) -> np.ndarray:
        """Return a boolean mask of the keys that have converged or reached ``max_passes``."""
        return (state.passes >= self.max_passes) | (
            state.moves.max(axis=1) < self.epsilon - TIE_TOLERANCE
        )

    def whole_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run all passes in memory, given one row per key with its ``ids``, ``points`` and ``model``."""
        for batch in batches:
            state = _KeyedModelState.of(batch["model"])
            lengths = to_numpy(batch["ids"].value_lengths())
            points = to_numpy(batch["points"].flatten())
            active_keys = np.arange(batch.num_rows)
            clusters = np.zeros(len(points), np.int32)
            while len(active_keys):
                new_clusters = self.absorb(state, active_keys, points, lengths)
                np.copyto(clusters, new_clusters, where=new_clusters >= 0)
                state.passes[active_keys] += 1
                active_keys = np.flatnonzero(~self.settled(state))
            clusters_per_key = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)).astype(np.int32), clusters
            )
            result_columns = {
                "clusters": clusters_per_key,
                "model": state.column(),
                "settled": self.settled(state),
            }
            yield pa.record_batch(
                {"key": batch["key"], "ids": batch["ids"], **result_columns}
            )

    def long_key(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream one pass over a hot key. The first row holds its ``model``, the rest an ``id`` and a ``point``."""
        first_batch = next(batches)
        key = first_batch["key"][:1]
        state = _KeyedModelState.of(first_batch["model"][:1])

        def build_result_batch(
            ids: pa.Array, clusters: np.ndarray, is_finished: np.ndarray | pa.Array
        ) -> pa.RecordBatch:
            ids, clusters = (
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in (ids, clusters)
            )
            result_columns = {
                "clusters": clusters,
                "model": state.column(),
                "settled": is_finished,
            }
            return pa.record_batch({"key": key, "ids": ids, **result_columns})

        for batch in filter(len, chain([first_batch[1:]], batches)):
            clusters = self.absorb(
                state,
                np.arange(1),
                to_numpy(batch["point"]),
                np.array([batch.num_rows]),
            )
            yield build_result_batch(batch["id"], clusters, pa.nulls(1, pa.bool_()))
        state.passes[0] += 1
        yield build_result_batch(
            first_batch["id"][:0], np.empty(0, np.int32), self.settled(state)
        )

    def run(
        self, points_df: DataFrame, models_df: DataFrame, buffered_points: int
    ) -> tuple[DataFrame, DataFrame]:
        """Fit all keys, returning each point's ``key``, ``id`` and last ``cluster``, and each key's final ``model``."""

        def process_hot_key(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.long_key(batches)

        dtypes = dict(points_df.dtypes)
        schema = f"key {dtypes['key']}, ids array<{dtypes['id']}>, clusters array<int>, model {_MODEL_SCHEMA}, settled boolean"
        regular_df, hot_df = split_hot_keys(points_df, ["key"], buffered_points)
        grouped_df = regular_df.groupBy("key").agg(
            expr("sort_array(collect_list(struct(id, point))) AS own")
        )
        grouped_df = lookup_join(
            grouped_df.selectExpr("key", "own.id AS ids", "own.point AS points"),
            models_df,
            "key",
        )
        finished_dfs = [materialize(grouped_df.mapInArrow(self.whole_keys, schema))]
        while hot_df is not None:
            pending_df = repartition_by(
                union_all(
                    [
                        hot_df,
                        lookup_join(hot_df.select("key").distinct(), models_df, "key"),
                    ]
                ),
                "key",
            )
            sorted_groups = pending_df.sortWithinPartitions("key", "id").groupBy("key")
            updated_df = materialize(
                sorted_groups.applyInArrow(process_hot_key, schema)
            )
            finished_dfs.append(
                lookup_join(
                    updated_df,
                    updated_df.filter("settled").select("key"),
                    "key",
                    "left_semi",
                )
            )
            models_df = updated_df.filter("NOT settled").select("key", "model")
            hot_df = (
                None
                if models_df.isEmpty()
                else lookup_join(hot_df, models_df, "key", "left_semi")
            )
        results_df = union_all(finished_dfs)
        assigned_df = results_df.select(
            "key", inline(arrays_zip("ids", "clusters")).alias("id", "cluster")
        )
        return assigned_df, results_df.filter("settled").select("key", "model")


def _select_points(df: DataFrame, key: str, id_column: str) -> DataFrame:
    return df.select(
        col(key).alias("key"),
        col(id_column).alias("id"),
        col("features").alias("point"),
    )


def _build_model_struct(k: int, centroids: Column, counts: Column) -> Column:
    return (
        struct(centroids, counts, array_repeat(lit(0.0), k), lit(0))
        .cast(_MODEL_SCHEMA)
        .alias("model")
    )


def sequential_kmeans(
    df: DataFrame,
    key: str,
    id_column: str,
    k: int,
    epsilon: float,
    max_passes: int = 100,
    start: Sequence[Sequence[float]] | None = None,
    buffered_points: int = MAX_BUFFERED_POINTS,
) -> DataFrame:
    """Fit online k-means on each key's ``features`` in id order until every centroid's last shift is below ``epsilon``.

    Centroids are initialized from ``start``, or from each key's first ``k`` points, and counts carry over between
    passes. Returns each point's ``cluster`` from the last pass, that cluster's ``centroid``, and its key's
    ``centroids`` and ``passes``. Keys with more than ``buffered_points`` points are streamed from Spark's
    external sort once per pass.
    """
    points_df = _select_points(df, key, id_column)
    if start is None:
        first_points = expr("sort_array(collect_list(struct(id, point))).point AS own")
        keys_df = (
            top_n_per_key(points_df, ["key"], ["id"], k)
            .groupBy("key")
            .agg(first_points)
        )
        # Pad keys that have fewer than k points with centroids at infinity, which are never the nearest.
        centroids = expr(
            f"concat(own, array_repeat(array_repeat(double('inf'), size(own[0])), {k} - size(own)))"
        )
    else:
        keys_df = points_df.select("key").distinct()
        centroids = lit(validate_initial_centroids(k, start).tolist())
    models_df = keys_df.select(
        "key", _build_model_struct(k, centroids, array_repeat(lit(0), k))
    )
    assigned_df, models_df = _SequentialUpdater(epsilon, max_passes).run(
        points_df, models_df, buffered_points
    )
    return lookup_join(assigned_df, models_df, "key").selectExpr(
        f"id AS `{id_column}`",
        f"key AS `{key}`",
        "cluster",
        "model.centroids[cluster] AS centroid",
        "filter(model.centroids, each -> each[0] != double('inf')) AS centroids",
        "model.passes",
    )


def update_centroids(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    id_column: str,
    k: int,
    buffered_points: int = MAX_BUFFERED_POINTS,
) -> DataFrame:
    """Update the existing centroids with one pass over new ``features`` in id order, and return those that changed.

    ``existing_df`` and the result both contain the key, the ``centroid`` index, its ``position`` and its point
    count ``n``. While a key has fewer than ``k`` centroids, each new point initializes the next one.
    """
    points_df = _select_points(df, key, id_column)
    existing_df = existing_df.withColumnRenamed(key, "key")
    grouped_df = existing_df.groupBy("key").agg(
        expr("sort_array(collect_list(struct(centroid, position, n))) AS own")
    )
    keys_df = lookup_join(
        points_df.groupBy("key").agg(expr("max(size(point)) AS axes")),
        grouped_df,
        "key",
    )

    def pad_to_k(field: str, default_sql: str) -> Column:
        return expr(
            f"transform(sequence(0, {k - 1}), i -> coalesce(get(own, i).{field}, {default_sql}))"
        )

    models_df = keys_df.select(
        "key",
        _build_model_struct(
            k, pad_to_k("position", "array_repeat(0D, axes)"), pad_to_k("n", "0L")
        ),
    )
    _, models_df = _SequentialUpdater(0.0, max_passes=1, fill_empty=True).run(
        points_df, models_df, buffered_points
    )
    centroids_df = models_df.select(
        "key",
        "model.counts",
        posexplode("model.centroids").alias("centroid", "position"),
    )
    centroids_df = centroids_df.selectExpr(
        "key", "centroid", "position", "counts[centroid] AS n"
    ).filter("n > 0")
    changed_df = lookup_join(
        centroids_df,
        existing_df.drop("position"),
        ["key", "centroid", "n"],
        "left_anti",
    )
    return changed_df.withColumnRenamed("key", key)
