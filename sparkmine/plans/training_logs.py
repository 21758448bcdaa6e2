"""Parse training logs into per-run loss curves and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from sparkmine.functions.text import (
    parse_batch_loss,
    parse_evaluation_fields,
    is_evaluation_line,
    parse_log_counter,
    parse_accuracy_counts,
    parse_log_timestamp,
)
from sparkmine.operators.history import (
    align_with_baseline,
    early_stopping,
    find_best_checkpoints,
    running_metrics,
)
from sparkmine.operators.ordering import with_rank
from sparkmine.runtime import materialize
from sparkmine.sources.logs import LINE_KEY
from sparkmine.sources.tables import read_table, stage_table

RUN_KEY = ("experiment_id", "run_no")
BASELINE_RUN = 1
PATIENCE = 50


def parse_loss_lines(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Parse and deduplicate batch loss lines, returning the line key, the requested ``columns`` and ``loss``.

    Supported columns are ``logged_at``, ``epoch``, ``batch``, ``correct`` and ``total``; missing fields are null.
    """
    counters = {name: parse_log_counter("line", name) for name in ("epoch", "batch")}
    fields = {
        "logged_at": parse_log_timestamp("line"),
        **counters,
        **parse_accuracy_counts("line"),
    }
    parsed_df = lines_df.select(
        *LINE_KEY,
        *(fields[name].alias(name) for name in columns),
        parse_batch_loss("line").alias("loss"),
    )
    return parsed_df.filter("loss IS NOT NULL").distinct()


def parse_evaluation_lines(lines_df: DataFrame) -> DataFrame:
    """Parse evaluation lines into ``epoch``, ``target``, ``val_loss`` and ``accuracy``, dropping duplicates."""
    return (
        lines_df.filter(is_evaluation_line("line"))
        .withColumns(parse_evaluation_fields("line"))
        .drop("line")
        .distinct()
    )


def write_loss_points(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write each run's loss curve, where ``step`` is the 0-based index of its loss lines in file order."""
    extra_columns = ("logged_at", "epoch", "batch")
    points_df = with_rank(
        materialize(parse_loss_lines(lines_df, *extra_columns)),
        RUN_KEY,
        ["line_no"],
        "step",
    )
    return stage_table(
        points_df.select(*LINE_KEY, "step", *extra_columns, "loss"), output_path
    )


def loss_curve_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's loss with its experiment's baseline run at each step."""
    lines_df = read_table(spark, folder, "training_logs")
    curves_df = with_rank(
        materialize(parse_loss_lines(lines_df)), RUN_KEY, ["line_no"], "step"
    )
    return align_with_baseline(curves_df, lines_df, *RUN_KEY, baseline=BASELINE_RUN)


def running_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running mean loss and cumulative accuracy within each epoch of each run."""
    batches_df = parse_loss_lines(
        read_table(spark, folder, "training_logs"), "epoch", "correct", "total"
    )
    batches_df = materialize(batches_df.filter("epoch IS NOT NULL"))
    return running_metrics(batches_df, [*RUN_KEY, "epoch"], "line_no").drop(
        "correct", "total", "loss"
    )


def best_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evaluations at which each run saves a new best checkpoint for a target."""
    evaluations_df = parse_evaluation_lines(
        read_table(spark, folder, "training_logs")
    ).drop("val_loss")
    return find_best_checkpoints(materialize(evaluations_df), RUN_KEY, "line_no")


def early_stopping_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the early stopping epoch for each run and target, using the last validation loss logged per epoch."""
    keys = [*RUN_KEY, "target"]
    grouped_by_epoch = parse_evaluation_lines(
        read_table(spark, folder, "training_logs")
    ).groupBy(*keys, "epoch")
    return early_stopping(
        materialize(grouped_by_epoch.agg(max_by("val_loss", "line_no").alias("loss"))),
        keys,
        PATIENCE,
    )
