"""Approximate Ward clustering for tables too large for exact, quadratic-time hierarchical clustering."""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from sparkmine.clustering.linkage import agglomerate, euclidean_matrix


def _compute_ward_labels(
    means: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Cluster weighted points with Ward linkage, numbering the clusters in order of their first point."""
    merge_costs = (
        euclidean_matrix(means, means) ** 2
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    labels = np.arange(len(means))
    for merge in islice(
        agglomerate(merge_costs, "ward", sizes=sizes, tolerance=0.0),
        max(len(means) - num_clusters, 0),
    ):
        labels[labels == merge.right] = merge.left
    return np.unique(labels, return_inverse=True)[1]


def ward_on_micro_clusters(
    df: DataFrame,
    id_column: str,
    num_clusters: int,
    num_micro_clusters: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a k-means ``micro_cluster`` based on its ``features``, and the resulting Ward ``cluster``.

    Only one mean and count per micro-cluster is collected to the driver. Clusters are numbered from 0 in
    order of their smallest id.
    """
    if df.isEmpty():
        return df.withColumns({"micro_cluster": lit(0), "cluster": lit(0)})
    vectors_df = df.withColumn("_vector", array_to_vector(col("features")))
    kmeans = KMeans(
        k=num_micro_clusters,
        seed=seed,
        featuresCol="_vector",
        predictionCol="micro_cluster",
    )
    assigned_df = kmeans.fit(vectors_df).transform(vectors_df)

    mean = vector_to_array(Summarizer.mean(col("_vector")))
    summaries = (
        assigned_df.groupBy("micro_cluster")
        .agg(F.min(id_column), count("*"), mean)
        .collect()
    )
    micro_cluster_ids, _, sizes, means = zip(
        *sorted(summaries, key=lambda summary: summary[1])
    )
    cluster_lookup = np.zeros(num_micro_clusters, np.int32)
    cluster_lookup[list(micro_cluster_ids)] = _compute_ward_labels(
        np.array(means), np.array(sizes, np.float64), num_clusters
    )
    return assigned_df.withColumn(
        "cluster", get(lit(cluster_lookup), col("micro_cluster"))
    ).drop("_vector")
