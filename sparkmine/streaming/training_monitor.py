"""Streaming job that aggregates per-epoch loss metrics for each training run from its logs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by

from sparkmine.plans.training_logs import RUN_KEY, parse_loss_lines
from sparkmine.streaming.sink import TableStream, parquet_stream


def epoch_loss_stream(spark: SparkSession, source: str, output: str) -> TableStream:
    """Upsert the count, mean, minimum and last loss per epoch. Handles duplicate and out-of-order lines."""
    keys = [*RUN_KEY, "epoch"]
    losses_df = parse_loss_lines(
        parquet_stream(spark, source, "training_logs"), "epoch"
    ).filter("epoch IS NOT NULL")
    epoch_metrics_df = losses_df.groupBy(*keys).agg(
        count("*").alias("loss_lines"),
        avg("loss").alias("mean_loss"),
        F.min("loss").alias("min_loss"),
        max_by("loss", "line_no").alias("last_loss"),
    )
    return TableStream(epoch_metrics_df, output, keys)
