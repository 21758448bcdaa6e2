"""Lloyd's k-means with user-supplied initial centroids, which MLlib's ``KMeans`` does not support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, when

from sparkmine.functions.arrays import matrix_udf
from sparkmine.functions.numbers import TIE_TOLERANCE, is_finite_vector
from sparkmine.learning.shards import Block, ShardedDataset, PartialSums
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.runtime import materialize


def validate_initial_centroids(
    k: int, initial_centroids: Sequence[Sequence[float]]
) -> np.ndarray:
    """Convert the initial centroids to a matrix, raising ``ValueError`` unless there are exactly ``k``."""
    centroids = np.array(initial_centroids, np.float64)
    if centroids.ndim != 2 or len(centroids) != k:
        raise ValueError(
            f"k-means with k={k} needs {k} starting centroids, not {len(centroids)}"
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    distances = np.stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )
    return (distances <= distances.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)


def assign_to_centroids(
    df: DataFrame,
    centroids: np.ndarray,
    features_column: str = "features",
    measure_to: np.ndarray | None = None,
) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centroid, or to ``measure_to[cluster]`` if given.

    Both columns are null if the vector is null, has the wrong length or contains non-finite values.
    """
    targets = centroids if measure_to is None else measure_to

    def assign_batch(points: np.ndarray) -> np.ndarray:
        clusters = _find_nearest_centroids(points, centroids)
        return np.column_stack(
            [clusters, np.linalg.norm(points - targets[clusters], axis=1)]
        )

    valid_features = when(
        is_finite_vector(features_column, centroids.shape[1]), col(features_column)
    )
    assigned_df = df.withColumn(
        "_nearest", matrix_udf(assign_batch, "array<double>")(valid_features)
    )
    return assigned_df.selectExpr(
        "*", "int(_nearest[0]) AS cluster", "_nearest[1] AS distance"
    ).drop("_nearest")


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model: the centroids before and after the final update, and the iteration count."""

    previous: np.ndarray
    centroids: np.ndarray
    iterations: int

    def last_assignment(
        self, df: DataFrame, features_column: str = "features"
    ) -> DataFrame:
        """Add each row's ``cluster`` from the last iteration and its ``distance`` to the updated centroid."""
        return assign_to_centroids(
            df, self.previous, features_column, measure_to=self.centroids
        )


def _compute_cluster_sums(block: Block, centroids: np.ndarray) -> PartialSums:
    clusters = _find_nearest_centroids(block["features"], centroids)
    k = len(centroids)
    sums = np.column_stack(
        [np.bincount(clusters, values, k) for values in block["features"].T]
    )
    return {"sums": sums, "counts": np.bincount(clusters, minlength=k)}


def fit_kmeans(
    df: DataFrame,
    k: int,
    initial_centroids: Sequence[Sequence[float]],
    epsilon: float,
    max_iterations: int = 100,
) -> KMeansModel:
    """Fit k-means on ``features``, iterating until every centroid shifts by less than ``epsilon``.

    Shifts are measured as Manhattan distance, and an empty cluster keeps its centroid. Each iteration is
    a single pass with no shuffle: every task returns ``k`` partial sums.
    """
    centroids = validate_initial_centroids(k, initial_centroids)
    model = KMeansModel(centroids, centroids, 0)
    with ShardedDataset.in_place(df.select("features")) as shards:
        while model.iterations < max_iterations and (
            totals := shards.total(_compute_cluster_sums, model.centroids)
        ):
            counts = totals["counts"][:, None]
            new_centroids = np.where(
                counts > 0, totals["sums"] / np.maximum(counts, 1), model.centroids
            )
            model = KMeansModel(model.centroids, new_centroids, model.iterations + 1)
            if np.abs(model.centroids - model.previous).sum(axis=1).max() < epsilon:
                break
    return model


def _assign_cluster_per_row(df: DataFrame, centroids: str) -> DataFrame:
    """Add ``cluster``, the index of the centroid nearest to ``features`` in the row's ``centroids`` array."""
    squared_distance = "aggregate(zip_with(centre, features, (a, b) -> (a - b) * (a - b)), 0D, (total, each) -> total + each)"
    distances_df = df.withColumn(
        "_gaps", expr(f"transform({centroids}, centre -> sqrt({squared_distance}))")
    )
    nearest_position = f"array_position(transform(_gaps, gap -> gap <= array_min(_gaps) + {TIE_TOLERANCE}), true)"
    return distances_df.withColumn(
        "cluster", expr(f"int({nearest_position} - 1)")
    ).drop("_gaps")


def fit_kmeans_per_key(
    df: DataFrame,
    key: str,
    k: int,
    initial_centroids: Sequence[Sequence[float]],
    epsilon: float,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit one model per key as in ``fit_kmeans``, with all keys sharing ``initial_centroids`` and aggregations.

    Adds each row's last assigned ``cluster``, and its key's final ``centroids`` and number of ``iterations``.
    Centroids are never collected to the driver, and converged keys are excluded from later iterations.
    """
    centroids = validate_initial_centroids(k, initial_centroids)
    mean = array(
        *(avg(col("features")[axis]) for axis in range(centroids.shape[1]))
    ).alias("mean")
    means_by_cluster = expr(
        "map_from_entries(collect_list(struct(cluster, mean))) AS means"
    )
    new_centroids = expr(
        "transform(previous, (centre, number) -> coalesce(means[number], centre))"
    )
    shift = "aggregate(zip_with(old, new, (a, b) -> abs(a - b)), 0D, (total, each) -> total + each)"
    has_converged = f"array_max(zip_with(previous, centroids, (old, new) -> {shift})) < {epsilon - TIE_TOLERANCE}D"
    active_df = (
        df.select(key).distinct().withColumn("centroids", lit(centroids.tolist()))
    )
    finished_dfs = []
    for iteration in range(1, max_iterations + 1):
        assigned_df = _assign_cluster_per_row(
            lookup_join(df.select(key, "features"), active_df, key, "inner"),
            "centroids",
        )
        means_df = assigned_df.groupBy(
            key, col("centroids").alias("previous"), "cluster"
        ).agg(mean)
        updated_df = (
            means_df.groupBy(key, "previous")
            .agg(means_by_cluster)
            .withColumn("centroids", new_centroids)
            .drop("means")
        )
        status_columns = {
            "iterations": lit(iteration),
            "settled": expr(has_converged) | lit(iteration == max_iterations),
        }
        models_df = materialize(updated_df.withColumns(status_columns))
        finished_dfs.append(models_df.filter("settled").drop("settled"))
        active_df = models_df.filter("NOT settled").select(key, "centroids")
        if active_df.isEmpty():
            break
    return _assign_cluster_per_row(
        lookup_join(df, union_all(finished_dfs), key), "previous"
    ).drop("previous")
