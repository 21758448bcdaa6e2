"""Streaming job that maintains one online k-means model per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.clustering.online_kmeans import MAX_BUFFERED_POINTS, update_centroids
from sparkmine.functions.arrays import assemble, array_to_columns
from sparkmine.plans.specimens import POSITION, with_finite_features
from sparkmine.sources.tables import SCHEMAS
from sparkmine.sources.upsert_table import ROWS_PER_FILE
from sparkmine.streaming.sink import TableStream

_KEYS = ("site_id", "centroid")
_SCHEMA = "site_id bigint, centroid int, x double, y double, n bigint"


def site_centroid_stream(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 3,
    max_buffered_points: int = MAX_BUFFERED_POINTS,
    rows_per_file: int = ROWS_PER_FILE,
) -> TableStream:
    """Build a stream that upserts each site's position centroids as specimen files arrive.

    Each micro-batch consumes all available files regardless of size, because files delivered together are
    unordered. Points are applied in ID order within a batch, and late points are applied on arrival. The output
    table is the only state, so it is always consistent with the applied batches. Each batch reads only the table
    files that contain its sites.
    """

    def compute_centroid_updates(points_df: DataFrame) -> DataFrame:
        stored_df = stream.table.read(matching=points_df.select("site_id").distinct())
        centroids_df = stored_df.select(
            *_KEYS, assemble(POSITION).alias("position"), "n"
        )
        updated_df = update_centroids(
            points_df, centroids_df, "site_id", "specimen_id", k, max_buffered_points
        )
        return updated_df.select(*_KEYS, *array_to_columns("position", POSITION), "n")

    specimens_df = with_finite_features(
        spark.readStream.schema(SCHEMAS["specimens"]).parquet(source), POSITION
    )
    stream = TableStream(
        specimens_df, output, _KEYS, _SCHEMA, compute_centroid_updates, rows_per_file
    )
    return stream
