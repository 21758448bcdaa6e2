"""Training history analysis: running metrics, best checkpoints, early stopping and baseline comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import (
    RunningAggregate,
    with_rank,
    with_running_aggregates,
)


def running_metrics(
    batches: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the running mean of ``loss`` and the cumulative accuracy ``correct / total`` to each batch."""
    sums = {
        f"_{name}": RunningAggregate("sum", col(name))
        for name in ("loss", "correct", "total")
    }
    return with_running_aggregates(
        batches, keys, [order_by], {**sums, "_batches": RunningAggregate("sum", lit(1))}
    ).select(
        *batches.columns,
        expr("_loss / _batches AS running_loss"),
        expr("try_divide(_correct, _total) AS running_accuracy"),
    )


def find_best_checkpoints(
    evaluations: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the evaluations whose ``accuracy`` exceeds 0 and all earlier values for the same run and ``target``.

    ``best_sum`` is the sum over targets of the run's best accuracy so far, and ``is_final`` marks the
    last improvement for each target.
    """
    aggregates = {
        "_before": RunningAggregate("max", col("accuracy"), "before"),
        "_best": RunningAggregate("max", col("accuracy"), "all"),
    }
    running_max_df = with_running_aggregates(
        evaluations, [*keys, "target"], [order_by], aggregates
    )
    improved_df = running_max_df.withColumn(
        "_gain", expr("accuracy - greatest(_before, 0D)")
    ).filter("_gain > 0")
    cumulative_df = with_running_aggregates(
        improved_df,
        keys,
        [order_by],
        {"best_sum": RunningAggregate("sum", col("_gain"))},
    )
    return cumulative_df.select(
        *evaluations.columns, "best_sum", expr("accuracy = _best AS is_final")
    )


def early_stopping(losses: DataFrame, keys: Sequence[str], patience: int) -> DataFrame:
    """Find the first ``epoch`` at which each run's ``loss`` has not improved for ``patience`` consecutive epochs.

    Returns ``stopped``, ``stop_epoch`` (the last epoch if the run never stops early), and the ``best_epoch``
    and ``best_loss`` up to that point.
    """
    running_min_df = with_running_aggregates(
        losses,
        keys,
        ["epoch"],
        {"_best": RunningAggregate("min", struct("loss", "epoch"))},
    )
    best_so_far_df = running_min_df.select(
        *keys,
        "epoch",
        expr("_best.epoch AS best_epoch"),
        expr("_best.loss AS best_loss"),
    )
    state_expr = "struct(epoch AS stop_epoch, best_epoch, best_loss)"
    end_states_df = (
        with_rank(best_so_far_df, [*keys, "best_epoch"], ["epoch"], "_waited")
        .groupBy(*keys)
        .agg(
            expr(f"min({state_expr}) FILTER (WHERE _waited = {patience}) AS _stop"),
            expr(f"max({state_expr}) AS _last"),
        )
    )
    result_df = end_states_df.select(
        *keys,
        expr("_stop IS NOT NULL AS stopped"),
        expr("coalesce(_stop, _last) AS _end"),
    )
    return result_df.select(*keys, "stopped", "_end.*")


def align_with_baseline(
    curves: DataFrame, runs: DataFrame, experiment_col: str, run_col: str, baseline: int
) -> DataFrame:
    """Join each run's ``loss`` to its baseline's loss at every ``step`` of the baseline curve."""
    baseline_df = curves.filter(col(run_col) == baseline).select(
        experiment_col, "step", col("loss").alias("baseline_loss")
    )
    other_runs = (
        runs.filter(col(run_col) != baseline).select(experiment_col, run_col).distinct()
    )
    run_steps = lookup_join(baseline_df, other_runs, experiment_col, "inner")
    return run_steps.join(
        curves.select(experiment_col, run_col, "step", "loss"),
        [experiment_col, run_col, "step"],
        "left",
    )
