"""Distance computation and flat clustering for specimens, by 2D position or by measurement vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, posexplode

from sparkmine.clustering.dbscan import dbscan
from sparkmine.clustering.kmeans import (
    assign_to_centroids,
    fit_kmeans,
    fit_kmeans_per_key,
)
from sparkmine.clustering.online_kmeans import sequential_kmeans
from sparkmine.clustering.vector_density import density_clusters
from sparkmine.functions import distances
from sparkmine.functions.arrays import assemble, array_to_columns
from sparkmine.functions.numbers import all_finite
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.operators.pairs import pair_distances, radius_join
from sparkmine.runtime import run_concurrently, materialize, scratch_folder
from sparkmine.sources.checkpoints import load_tensors
from sparkmine.sources.numeric_text import scan_positional, scan_vectors
from sparkmine.sources.tables import read_table, stage_table

POSITION = ("x", "y")
MEASUREMENTS = ("m0", "m1", "m2", "m3")
RADIUS = 2.0
INITIAL_CENTROIDS = ((50, 41), (50, 70), (43, 50))
TEXT_LAYOUTS = {
    "points": {"width": 2},
    "labelled": {"width": 4, "header": True, "label": True},
    "spaced": {"width": 2, "separator": None, "label": True, "intercept": True},
}

_CENTROID = ("centroid_x", "centroid_y")


def with_finite_features(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Keep rows whose ``columns`` are all finite and assemble those columns into a ``features`` vector."""
    return df.filter(all_finite(*columns)).withColumn("features", assemble(columns))


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the specimens that have finite coordinates."""
    return with_finite_features(read_table(spark, folder, "specimens"), POSITION)


def read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the specimens whose four measurements are all finite."""
    return with_finite_features(read_table(spark, folder, "specimens"), MEASUREMENTS)


def ingest_numeric_text(
    spark: SparkSession, source_path: str, rejects_path: str
) -> DataFrame:
    """Load the ``TEXT_LAYOUTS`` sub-folders into one DataFrame and write rejected lines to ``rejects_path``."""
    scans = {
        name: scan_vectors(spark, f"{source_path}/{name}", **options)
        for name, options in TEXT_LAYOUTS.items()
    }
    stage_table(
        union_all(
            scan.rejected.withColumn("layout", lit(name))
            for name, scan in scans.items()
        ),
        rejects_path,
    )
    vectors_df = union_all(
        scan.vectors.withColumn("layout", lit(name)) for name, scan in scans.items()
    )
    feature_exprs = [
        f"get(features, {index}) AS f{index}" for index in range(len(MEASUREMENTS))
    ]
    return vectors_df.selectExpr("layout", *feature_exprs, "label")


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five distance metrics on the measurements of each pair of specimens within a site."""
    metrics = (
        distances.euclidean,
        distances.cityblock,
        distances.cosine,
        distances.canberra,
        distances.correlation,
    )
    metrics_by_name = {metric.__name__: metric for metric in metrics}
    return pair_distances(
        read_measurements(spark, folder),
        ["site_id"],
        "specimen_id",
        MEASUREMENTS,
        metrics_by_name,
    )


def custom_metric_pairs(
    spark: SparkSession, folder: str, metric: distances.Metric = distances.chebyshev
) -> DataFrame:
    """Compute a custom ``metric`` on the measurements of each pair of specimens within a site."""
    return pair_distances(
        read_measurements(spark, folder),
        ["site_id"],
        "specimen_id",
        MEASUREMENTS,
        {"distance": metric},
    )


def radius_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find all neighbours within ``RADIUS`` of each specimen's position."""
    return radius_join(read_positions(spark, folder), "specimen_id", POSITION, RADIUS)


def measurement_neighbours(
    spark: SparkSession, folder: str, radius: float = 0.1
) -> DataFrame:
    """Find all neighbours within ``radius`` of each specimen's measurement vector, across all sites."""
    return radius_join(
        read_measurements(spark, folder), "specimen_id", MEASUREMENTS, radius
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, radius: float = 1.1
) -> DataFrame:
    """Find each embedding's neighbours within ``radius``. For unit vectors the default is cosine similarity ~0.4."""
    return radius_join(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", radius
    )


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to the nearest of the ten saved centroids."""
    centroids = load_tensors(
        read_table(spark, folder, "model_weights"), {"centroids": (10, 64)}
    )["centroids"]
    return assign_to_centroids(
        read_table(spark, folder, "embeddings"), centroids, "embedding"
    ).drop("embedding")


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (k=3) on all positions, starting from ``INITIAL_CENTROIDS``, with a convergence tolerance of 1."""
    points_df = read_positions(spark, folder)
    model = fit_kmeans(points_df, 3, INITIAL_CENTROIDS, epsilon=1.0)
    assigned_df = model.last_assignment(points_df).withColumn(
        "centroid", lit(model.centroids.tolist())[col("cluster")]
    )
    iterations = lit(model.iterations).alias("rounds")
    return assigned_df.select(
        "specimen_id", "cluster", *array_to_columns("centroid", _CENTROID), iterations
    )


def site_sequential_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run online k-means (k=3) on each site's positions, in arrival order."""
    clustered_df = sequential_kmeans(
        read_positions(spark, folder), "site_id", "specimen_id", k=3, epsilon=1.0
    )
    return clustered_df.select(
        "specimen_id",
        "site_id",
        "cluster",
        *array_to_columns("centroid", _CENTROID),
        "passes",
    )


def site_kmeans_comparison(
    spark: SparkSession, folder: str, output: str | None = None, epsilon: float = 1.0
) -> DataFrame:
    """Compare batch and online k-means assignments within each site, both initialized from the class means.

    The final centroids for each site and method are written to ``output``.
    """
    points_df = read_measurements(spark, folder)
    class_means_df = (
        points_df.filter("subset = 'train' AND label BETWEEN 0 AND 2")
        .groupBy("label")
        .avg(*MEASUREMENTS)
    )
    init_centroids = [row[1:] for row in sorted(class_means_df.collect())]
    points_df = points_df.filter(lit(bool(init_centroids))).select(
        "specimen_id", "site_id", "features"
    )
    init_centroids = init_centroids or [[0.0] * len(MEASUREMENTS)]
    methods = {
        "batch": lambda: materialize(
            fit_kmeans_per_key(
                points_df, "site_id", len(init_centroids), init_centroids, epsilon
            )
        ),
        "online": lambda: sequential_kmeans(
            points_df,
            "site_id",
            "specimen_id",
            len(init_centroids),
            epsilon,
            start=init_centroids,
        ),
    }
    batch_df, online_df = results = run_concurrently(spark, methods.values())
    combined_df = union_all(
        df.withColumn("method", lit(method)) for method, df in zip(methods, results)
    )
    sites_df = combined_df.select("site_id", "method", "centroids").distinct()
    centroids_df = sites_df.select(
        "site_id", "method", posexplode("centroids").alias("cluster", "centroid")
    )
    stage_table(centroids_df, output or scratch_folder(spark, "site-centroids"))

    def distance_sql(centroid: str) -> str:
        return f"sqrt({' + '.join(f'pow(features[{i}] - {centroid}[{i}], 2)' for i in range(len(MEASUREMENTS)))})"

    online_df = online_df.selectExpr(
        "specimen_id", "cluster AS online_cluster", "centroid", "passes"
    )
    return batch_df.join(online_df, "specimen_id").selectExpr(
        "specimen_id",
        "site_id",
        "cluster AS batch_cluster",
        f"{distance_sql('centroids[cluster]')} AS batch_distance",
        "iterations AS rounds",
        "online_cluster",
        f"{distance_sql('centroid')} AS online_distance",
        "passes",
    )


def cluster_point_file(
    spark: SparkSession, path: str, eps: float = RADIUS, min_points: int = 2
) -> DataFrame:
    """Run DBSCAN on a headerless ``id,x,y`` text file and return each point's ``cluster`` and ``cluster_size``."""
    points_df = scan_positional(
        spark, path, "specimen_id bigint, x double, y double"
    ).filter(all_finite(*POSITION))
    clustered_df = materialize(
        dbscan(points_df, "specimen_id", POSITION, eps, min_points).select(
            "specimen_id", "cluster"
        )
    )
    sizes_df = clustered_df.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return lookup_join(clustered_df, sizes_df, "cluster").select(
        "specimen_id", "cluster", "cluster_size"
    )


def dbscan_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and bounding box of each DBSCAN cluster of positions, using ``min_points=5``."""
    return (
        dbscan(read_positions(spark, folder), "specimen_id", POSITION, RADIUS, 5)
        .groupBy("cluster")
        .agg(
            count("*").alias("size"),
            count_if("core").alias("core_points"),
            F.min("specimen_id").alias("first_id"),
            *(
                expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
                for axis in POSITION
                for agg_name in ("min", "max")
            ),
        )
    )


def measurement_density_clusters(
    spark: SparkSession, folder: str, eps: float = 0.25, min_points: int = 5
) -> DataFrame:
    """Run density-based clustering on the four specimen measurements. Cluster 0 is noise."""
    return density_clusters(
        read_measurements(spark, folder), "specimen_id", MEASUREMENTS, eps, min_points
    )


def embedding_density_clusters(
    spark: SparkSession, folder: str, eps: float = 1.1, min_points: int = 3
) -> DataFrame:
    """Run density-based clustering on embeddings, for when the number of clusters is unknown. Cluster 0 is noise."""
    return density_clusters(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", eps, min_points
    )
