"""Preprocess raw ad clicks into a clean click table and a user roster."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit

from sparkmine.functions.classes import class_column_names, encode_joint_label, one_hot
from sparkmine.functions.numbers import MISSING
from sparkmine.operators.aggregates import MODES, aggregate_features
from sparkmine.operators.encoders import clean_sentinels
from sparkmine.operators.folds import round_robin_folds, stratified_folds
from sparkmine.operators.hot_keys import HotKeySplit
from sparkmine.operators.joins import lookup_join, union_all, union_distinct
from sparkmine.operators.ordering import dedup_first
from sparkmine.runtime import run_concurrently, repartition_for_aggregation, materialize
from sparkmine.sources.csv_files import scan_csv
from sparkmine.sources.predictions import TARGETS
from sparkmine.sources.tables import SCHEMAS, read_table, stage_table

CLICK_SCHEMA = "user_id bigint, time int, creative_id bigint, click_times int"
CLICK_ORDER = ("time", "creative_id", "click_times")
CLICK_KEY = ("user_id", *CLICK_ORDER)
AD_FIELDS = ("ad_id", "product_id", "product_category", "advertiser_id", "industry")
INDICATORS = tuple(
    name
    for target, num_classes in TARGETS.items()
    for name in class_column_names(target, num_classes)
)

# Labelled users are assigned to folds 0 to 4; unlabelled users go to fold 5.
FOLDS = 5
FOLD_SEED = 2020


class ClickInputs(NamedTuple):
    """The click ``log`` with its ``subset`` column, the ad ``catalog`` and the 1-based user ``labels``."""

    log: DataFrame
    catalog: DataFrame
    labels: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> ClickInputs:
        """Read the three Parquet tables."""
        return cls(
            *(
                read_table(spark, folder, name)
                for name in ("click_log", "ad_catalog", "user_labels")
            )
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> ClickInputs:
        """Read ``train_clicks.csv``, ``test_clicks.csv``, ``ads.csv`` and ``users.csv``, each a file or folder."""
        log_df = union_all(
            scan_csv(spark, f"{folder}/{subset}_clicks.csv", CLICK_SCHEMA).withColumn(
                "subset", lit(subset)
            )
            for subset in ("train", "test")
        )
        catalog_df = scan_csv(spark, f"{folder}/ads.csv", SCHEMAS["ad_catalog"])
        return cls(
            log_df,
            catalog_df,
            scan_csv(spark, f"{folder}/users.csv", SCHEMAS["user_labels"]),
        )

    def log_by_user(self) -> HotKeySplit:
        """Return the ``clean_clicks`` rows before deduplication, which per-user operations can do at no extra cost."""
        user_split = HotKeySplit.of(fill_click_nulls(self.log), "user_id")
        return user_split.transform(lambda df: with_ad_fields(df, self.catalog))

    def clean_clicks(self) -> DataFrame:
        """Return deduplicated clicks joined with their ad fields, with missing values filled with -1."""
        clicks_df = repartition_for_aggregation(
            fill_click_nulls(self.log), self.log.count(), *CLICK_KEY
        )
        return with_ad_fields(clicks_df.distinct(), self.catalog)

    def user_ids(self) -> DataFrame:
        """Return the distinct IDs of ``users``."""
        return union_distinct(
            df.select("user_id")
            for df in (self.labels, self.log.filter("subset = 'test'"))
        )

    def users(self) -> DataFrame:
        """Return users who are labelled or appear in the test log, with 0-based labels (-1 if unlabelled)."""
        return self.labelled_users().unionByName(self.unlabelled_users())

    def labelled_users(self) -> DataFrame:
        """Return the labelled users with 0-based labels."""
        return self.labels.selectExpr(
            "user_id", *(f"{target} - 1 AS {target}" for target in TARGETS)
        )

    def unlabelled_users(self) -> DataFrame:
        """Return the users in the test log who have no labels."""
        test_users_df = self.log.filter("subset = 'test'").select("user_id").distinct()
        # Avoid an anti join: Spark pushes it below the distinct, where users with many clicks would skew it.
        unlabelled_df = test_users_df.join(self.labels, "user_id", "left").filter(
            "age IS NULL"
        )
        return unlabelled_df.selectExpr(
            "user_id", *(f"{MISSING} AS {target}" for target in TARGETS)
        )

    def roster(self, num_folds: int = FOLDS) -> DataFrame:
        """Return ``users`` with a ``labelled`` flag, the age-gender ``joint_label`` and a ``fold`` based on ID rank."""
        labelled_df = round_robin_folds(self.labelled_users(), ["user_id"], num_folds)
        return labelled_df.unionByName(
            self.unlabelled_users().withColumn("fold", lit(num_folds))
        ).select(
            "user_id",
            expr(f"fold < {num_folds} AS labelled"),
            *TARGETS,
            encode_joint_label("age", "gender", TARGETS["gender"]).alias("joint_label"),
            "fold",
        )

    def stored_clicks_and_roster(self, num_folds: int = FOLDS) -> list[DataFrame]:
        """Materialize ``clean_clicks`` and ``roster`` for jobs that read them repeatedly."""
        tasks = [
            lambda: materialize(self.clean_clicks()),
            lambda: materialize(self.roster(num_folds)),
        ]
        return run_concurrently(self.log.sparkSession, tasks)


def fill_click_nulls(log_df: DataFrame) -> DataFrame:
    """Select the four click key columns, filling missing values with -1."""
    return clean_sentinels(log_df.select(*CLICK_KEY), CLICK_ORDER)


def with_ad_fields(clicks_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Join ad fields to clicks on ``creative_id``. Duplicate catalog rows are dropped to prevent join fan-out."""
    ads_df = clean_sentinels(
        catalog_df.select("creative_id", *AD_FIELDS), AD_FIELDS
    ).distinct()
    return (
        lookup_join(clicks_df, ads_df, "creative_id")
        .select(*clicks_df.columns, *AD_FIELDS)
        .fillna(MISSING, list(AD_FIELDS))
    )


def with_indicators(df: DataFrame) -> DataFrame:
    """Add one-hot columns for age and gender; all are 0 for an unlabelled user."""
    return df.select(
        "*",
        *(
            column
            for target, num_classes in TARGETS.items()
            for column in one_hot(target, num_classes)
        ),
    )


class PreprocessedTables(NamedTuple):
    """The tables written by ``preprocess``, each in a sub-folder named after its field."""

    clicks: DataFrame
    labelled_users: DataFrame
    unlabelled_users: DataFrame


def preprocess(
    inputs: ClickInputs, output_path: str, num_folds: int = FOLDS
) -> PreprocessedTables:
    """Write the clean, labelled clicks sorted by time, and the two user tables. A rerun overwrites them."""
    labelled_df = lookup_join(
        inputs.clean_clicks(), inputs.labelled_users(), "user_id"
    ).fillna(MISSING, list(TARGETS))
    # Sort by the full key so a high-volume day can be split across several files.
    clicks_df = with_indicators(
        labelled_df.orderBy("time", "user_id", "creative_id", "click_times")
    )
    roster_df = inputs.roster(num_folds)
    write_tasks = [
        lambda: stage_table(clicks_df, f"{output_path}/clicks"),
        lambda: stage_table(
            roster_df.filter("labelled"), f"{output_path}/labelled_users"
        ),
        lambda: stage_table(
            roster_df.filter("NOT labelled"), f"{output_path}/unlabelled_users"
        ),
    ]
    return PreprocessedTables(*run_concurrently(clicks_df.sparkSession, write_tasks))


def user_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled and unlabelled users with 0-based labels, a joint label and a fold."""
    return ClickInputs.from_tables(spark, folder).roster()


def stratified_user_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled users to five shuffled, reproducible folds, stratified by joint label."""
    users_df = ClickInputs.from_tables(spark, folder).labelled_users()
    labels_df = users_df.select(
        "user_id",
        encode_joint_label("age", "gender", TARGETS["gender"]).alias("joint_label"),
    )
    return stratified_folds(labels_df, "user_id", "joint_label", FOLDS, FOLD_SEED)


def first_click_per_creative(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's earliest click on each creative."""
    keys = ["user_id", "creative_id"]
    order_by = ["time", "click_times"]
    return dedup_first(
        fill_click_nulls(read_table(spark, folder, "click_log")), keys, order_by
    ).select(*keys, *order_by)


def click_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all nine aggregates of ``click_times`` over deduplicated clicks, grouped by creative and day."""
    keys = ["creative_id", "time"]
    log_df = read_table(spark, folder, "click_log").filter(
        "creative_id IS NOT NULL AND time IS NOT NULL"
    )
    return aggregate_features(
        log_df.select(*CLICK_KEY).distinct(),
        keys,
        [("click_times", mode) for mode in MODES],
    )


def _count_violations(
    df: DataFrame, rules: dict[str, tuple[str, str]], weight_sql: str = "1"
) -> DataFrame:
    """Return checked and failed counts per rule. Each rule is a pair of SQL predicates: (scope, violation)."""
    reports_sql = ", ".join(
        f"struct('{rule}' AS rule, coalesce(sum({weight_sql}) FILTER (WHERE {scope_sql}), 0) AS checked,"
        f" coalesce(sum({weight_sql}) FILTER (WHERE ({scope_sql}) AND ({violation_sql})), 0) AS failed)"
        for rule, (scope_sql, violation_sql) in rules.items()
    )
    return df.agg(expr(f"array({reports_sql}) AS reports")).select(inline("reports"))


def audit_inputs(inputs: ClickInputs) -> DataFrame:
    """Count, per ``rule``, the records that preprocessing would silently drop, fill or fail to match."""
    ads_df = clean_sentinels(
        inputs.catalog.select("creative_id", "product_id", "industry"),
        ["product_id", "industry"],
    )
    ads_df = ads_df.distinct()
    click_counts_df = lookup_join(
        inputs.log.groupBy(*CLICK_KEY).count(), ads_df, "creative_id"
    )
    weighted_clicks_df = click_counts_df.select(
        "*", expr("stack(2, false, 1L, true, count - 1) AS (repeated, n)")
    )
    click_rules = {
        "repeated_click": ("true", "repeated"),
        "missing_value": ("true", " OR ".join(f"{name} IS NULL" for name in CLICK_KEY)),
        "unknown_creative": ("true", "creative_id IS NOT NULL AND industry IS NULL"),
    }
    ad_rules = {
        "missing_product": ("true", f"product_id = {MISSING}"),
        "missing_industry": ("true", f"industry = {MISSING}"),
    }

    log_users_df = inputs.log.groupBy("user_id").agg(
        expr("any(subset = 'test') AS in_test")
    )
    users_df = log_users_df.join(
        inputs.labels.selectExpr("user_id", "true AS labelled"), "user_id", "full"
    )
    user_rules = {
        "user_off_roster": ("in_test IS NOT NULL", "labelled IS NULL AND NOT in_test"),
        "labelled_in_test": ("labelled", "in_test"),
        "labelled_without_clicks": ("labelled", "in_test IS NULL"),
    }
    return union_all(
        [
            _count_violations(weighted_clicks_df, click_rules, "n"),
            _count_violations(ads_df, ad_rules),
            _count_violations(users_df, user_rules),
        ]
    )


def click_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality report for the click log, the ad catalog and the user labels."""
    return audit_inputs(ClickInputs.from_tables(spark, folder))
