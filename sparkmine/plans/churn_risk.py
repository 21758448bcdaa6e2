"""Production churn scoring: train a model once on all labelled users, save it, and score any feature table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from sparkmine.learning.binary_models import DeepFm
from sparkmine.learning.model_store import FitJob, SavedModel, fit_and_save
from sparkmine.operators.joins import attach_labels
from sparkmine.operators.ordering import with_global_index
from sparkmine.plans.churn import (
    FEATURE_SETS,
    INTERVALS,
    churn_preparation,
    churn_settings,
)
from sparkmine.runtime import materialize, release, scratch_folder, create_local_df
from sparkmine.sources.tables import read_table, stage_table

# The largest feature set that is independent of the cross-validation fold.
FEATURE_SET = "diff"
FEATURES = (*INTERVALS, *FEATURE_SETS[FEATURE_SET])
# Models with early stopping hold out one in this many labelled users for validation.
WATCH_ONE_IN = 10

_RISK_SCORE_SCHEMA = (
    "user_id bigint, label int, score double, prediction int, risk_rank bigint"
)


def _select_user_features(features_df: DataFrame) -> DataFrame:
    return features_df.filter(
        (col("feature_set") == FEATURE_SET) & (col("fold") == 0)
    ).select("user_id", *FEATURES)


def fit_risk_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    model_path: str,
    model: str = "logistic",
    changes: Mapping | None = None,
) -> bool:
    """Fit and save ``model``, with ``changes`` overriding its default hyperparameters.

    Return False without fitting unless the labelled users include both classes.
    """
    hyperparams = churn_settings(model, FEATURE_SET, changes)
    train_df = materialize(
        attach_labels(_select_user_features(features_df), labels_df, "user_id")
    )
    is_deepfm = isinstance(hyperparams, DeepFm)
    if has_both_classes := bool(
        train_df.agg(F.min("label") < F.max("label")).first()[0]
    ):
        validation_flag_sql = (
            f"int({is_deepfm} AND pmod(hash(user_id), {WATCH_ONE_IN}) = 0)"
        )
        split_df = train_df.withColumns(
            {"key": xxhash64("user_id"), "part": expr(validation_flag_sql)}
        )
        job = FitJob(
            hyperparams,
            churn_preparation(train_df, FEATURE_SET, is_deepfm),
            split_df,
            model_path,
        )
        fit_and_save(features_df.sparkSession, [job])
    release(train_df)
    return has_both_classes


def score_risk(features_df: DataFrame, model_path: str) -> DataFrame:
    """Return each user's ``score``, ``prediction`` and ``risk_rank`` using the latest model saved at ``model_path``."""
    scored_df = materialize(
        SavedModel.load(features_df.sparkSession, model_path).score(
            _select_user_features(features_df)
        )
    )
    ranked_df = with_global_index(scored_df, [desc("score"), "user_id"], "place")
    return ranked_df.selectExpr(
        "user_id", "score", "prediction", "place + 1 AS risk_rank"
    )


def churn_risk_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str = "logistic",
    changes: Mapping | None = None,
) -> DataFrame:
    """Train a churn model, save it to ``output/model``, and write all users ranked by risk to ``output/scores``."""
    features_df, labels_df = (
        read_table(spark, folder, name) for name in ("churn_features", "churn_labels")
    )
    output = output or scratch_folder(spark, "churn-risk")
    ranked_df = create_local_df(spark, [], _RISK_SCORE_SCHEMA)
    if fit_risk_model(features_df, labels_df, f"{output}/model", model, changes):
        ranked_df = (
            score_risk(features_df, f"{output}/model")
            .join(labels_df, "user_id", "left")
            .select(*ranked_df.columns)
        )
    return stage_table(ranked_df, f"{output}/scores")
