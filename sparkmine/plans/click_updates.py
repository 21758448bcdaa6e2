"""Incrementally update the click and user tables from batches that may contain late or duplicate rows."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sparkmine.operators.encoders import clean_sentinels
from sparkmine.operators.joins import attach_features, lookup_join
from sparkmine.plans.click_features import (
    PROFILE,
    PROFILE_COLUMNS,
    with_activity_profile,
)
from sparkmine.plans.clicks import CLICK_KEY, CLICK_ORDER, CLICK_SCHEMA, ClickInputs
from sparkmine.runtime import materialize, release, create_local_df
from sparkmine.sources.filesystem import escape_glob
from sparkmine.sources.tables import write_output
from sparkmine.sources.upsert_table import UpsertTable

DAYS_PER_DELIVERY = 7
# An update reads the latest snapshot plus all later versions, so this limits read amplification.
VERSIONS_PER_SNAPSHOT = 8
PROFILE_SCHEMA = ", ".join(
    f"{name} {'double' if mode in ('mean', 'std') else 'bigint'}"
    for name, (_, mode) in zip(PROFILE_COLUMNS, PROFILE)
)

_MERGE_LOG_SCHEMA = "arrival_day int, rows bigint"


def open_click_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the deduplicated click table. Each version number is the latest arrival day it includes.

    Files are range-partitioned by day, so a batch is only matched against clicks from the days it covers.
    """
    schema = (
        f"{CLICK_SCHEMA}, first_arrival_day int, last_arrival_day int, copies bigint"
    )
    return UpsertTable(spark, path, schema, [*CLICK_ORDER, "user_id"])


def get_merged_row_counts(table: UpsertTable) -> dict[int, int]:
    """Return the number of rows merged into the click table for each arrival day."""
    log_paths = [
        escape_glob(f"{table.path}/receipts/version={version}")
        for version in table.versions()
    ]
    return (
        dict(table.spark.read.schema(_MERGE_LOG_SCHEMA).parquet(*log_paths).collect())
        if log_paths
        else {}
    )


def _upsert_days(
    table: UpsertTable, batch_df: DataFrame, row_counts: dict[int, int]
) -> None:
    """Upsert a batch of clicks. Its merge log entry only takes effect once the version is committed."""
    incoming_df = clean_sentinels(batch_df, CLICK_ORDER).selectExpr(
        *CLICK_KEY,
        "arrival_day AS first_arrival_day",
        "arrival_day AS last_arrival_day",
        "1L AS copies",
    )
    # Only late rows can already exist. Materialize their keys so Spark can tell whether the join needs a shuffle.
    late_keys_df = materialize(
        table.could_hold(incoming_df.select(*CLICK_KEY)).distinct()
    )
    existing_df = table.read(matching=late_keys_df)
    agg_exprs = [F.min("first_arrival_day"), F.max("last_arrival_day"), F.sum("copies")]
    merge_log_df = create_local_df(
        table.spark, row_counts.items(), _MERGE_LOG_SCHEMA
    ).coalesce(1)
    write_output(merge_log_df, f"{table.path}/receipts/version={max(row_counts)}")
    table.upsert(
        incoming_df.unionByName(existing_df)
        .groupBy(*CLICK_KEY)
        .agg(*agg_exprs)
        .toDF(*incoming_df.columns),
        max(row_counts),
    )
    release(late_keys_df)
    table.compact(VERSIONS_PER_SNAPSHOT)


def merge_deliveries(log_df: DataFrame, path: str) -> DataFrame:
    """Merge the weekly deliveries in ``log_df`` into the click table at ``path``, oldest first.

    Arrival days that are already merged are skipped, so rerunning resumes an interrupted job and a week
    can be loaded in parts. Raises ``ValueError`` before merging anything if a day is resubmitted with a
    different row count, or is first submitted after a later day has been merged.
    """
    table = open_click_table(log_df.sparkSession, path)
    merged_counts = get_merged_row_counts(table)
    input_counts = dict(sorted(log_df.groupBy("arrival_day").count().collect()))
    pending_days = [
        day for day in input_counts if input_counts[day] != merged_counts.get(day)
    ]
    if merged_counts and (
        conflicting_days := [day for day in pending_days if day <= max(merged_counts)]
    ):
        raise ValueError(
            f"the rows that arrived on day(s) {conflicting_days} differ from those merged into {path}"
        )

    weekly_df = log_df.withColumn(
        "delivery", expr(f"floor((arrival_day - 1) / {DAYS_PER_DELIVERY})")
    )
    pending_df = materialize(
        weekly_df.filter(col("arrival_day").isin(pending_days)),
        partition_by=["delivery"],
    )
    for delivery, days in groupby(
        pending_days, lambda day: (day - 1) // DAYS_PER_DELIVERY
    ):
        _upsert_days(
            table,
            pending_df.filter(col("delivery") == delivery),
            {day: input_counts[day] for day in days},
        )
    release(pending_df)
    return table.read()


def open_user_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of user labels and activity profiles."""
    return UpsertTable(
        spark,
        path,
        f"user_id bigint, age int, gender int, {PROFILE_SCHEMA}",
        ["user_id"],
    )


def refresh_user_features(
    table: UpsertTable, inputs: ClickInputs, through_day: int
) -> None:
    """Update the user table with rows that arrived by ``through_day``, which becomes its new version.

    Profiles are recomputed only for new users and users with rows that arrived after the current
    version, and only changed profiles are written. Existing labels are preserved. The refresh is
    idempotent.
    """
    versions = table.versions()
    if versions and through_day <= versions[-1]:
        return
    inputs = inputs._replace(log=inputs.log.filter(col("arrival_day") <= through_day))
    if not versions:
        table.upsert(
            with_activity_profile(inputs.users(), inputs.log_by_user()), through_day
        )
        return
    active_ids_df = (
        inputs.log.filter(col("arrival_day") > versions[-1])
        .select("user_id")
        .distinct()
    )
    existing_users_df = table.read(matching=active_ids_df).withColumn(
        "stored_size", col("user_id__size")
    )
    new_users_df = inputs.users().join(table.read(), "user_id", "left_anti")
    users_df = materialize(
        existing_users_df.unionByName(new_users_df, allowMissingColumns=True)
    )
    user_log_df = lookup_join(
        inputs.log, users_df.select("user_id"), "user_id", "left_semi"
    )
    profiles_df = with_activity_profile(
        users_df, inputs._replace(log=user_log_df).log_by_user()
    )
    table.upsert(profiles_df.filter("NOT stored_size <=> user_id__size"), through_day)
    table.compact(VERSIONS_PER_SNAPSHOT)
    release(users_df)


def changes_since(table: UpsertTable, version: int) -> DataFrame:
    """Return the user table with an ``action`` column: inserted, updated or unchanged since ``version``."""
    previous_df = table.read(as_of=version).selectExpr(
        "user_id", "user_id__size AS stored_size"
    )
    action_sql = "if(stored_size IS NULL, 'inserted', if(stored_size != user_id__size, 'updated', 'unchanged'))"
    return (
        attach_features(table.read(), previous_df, ["user_id"])
        .withColumn("action", expr(action_sql))
        .drop("stored_size")
    )
