"""User-level feature engineering from click logs: aggregates, sequences, target encodings and embeddings.

A ``log`` argument holds enriched clicks keyed by user and may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, transform

from sparkmine.functions.arrays import array_to_columns
from sparkmine.functions.numbers import MISSING
from sparkmine.learning.skipgram import SkipGram
from sparkmine.operators import target_encoding
from sparkmine.operators.aggregates import aggregate_features, feature_name
from sparkmine.operators.hot_keys import HotKeySplit
from sparkmine.operators.joins import attach_features
from sparkmine.operators.ordering import top_n_per_key
from sparkmine.operators.sequences import (
    build_vocabulary,
    matrix_options,
    pad_sequences,
    pool_sequences,
    sequence_pieces,
    sequence_texts,
    vector_width,
)
from sparkmine.plans.clicks import (
    CLICK_ORDER,
    FOLDS,
    INDICATORS,
    ClickInputs,
    fill_click_nulls,
    with_ad_fields,
    with_indicators,
)
from sparkmine.runtime import (
    bounded_tasks,
    repartition_for_aggregation,
    materialize,
    release,
    scratch_folder,
)
from sparkmine.sources.embedding_text import read_embedding_text, write_embedding_text
from sparkmine.sources.tables import read_table, stage_table

SEQUENCE_FIELDS = (
    "product_id",
    "ad_id",
    "creative_id",
    "advertiser_id",
    "industry",
    "product_category",
    "time",
    "click_times",
)
ENCODED_FIELDS = ("creative_id", "ad_id", "product_id", "advertiser_id", "industry")
NUMERIC_FIELDS = ("time", "click_times")
COUNTED_FIELDS = (
    "ad_id",
    "creative_id",
    "advertiser_id",
    "industry",
    "product_id",
    "time",
)

PROFILE = (
    ("", "size"),
    *((field, "unique") for field in COUNTED_FIELDS),
    *(("click_times", agg) for agg in ("sum", "mean", "std")),
)
PROFILE_COLUMNS = tuple(
    feature_name(["user_id"], column, agg) for column, agg in PROFILE
)

# By default, model inputs are truncated to each user's first 128 clicks.
SEQUENCE_LENGTH = 128
# Outputs have one column per embedding dimension. This is the fallback when the embedding table is empty.
DEFAULT_VECTOR_WIDTH = 16


def _aggregate_profile(log: DataFrame, small_groups: bool = False) -> DataFrame:
    return aggregate_features(
        log.distinct(), "user_id", PROFILE, small_groups=small_groups
    )


def with_activity_profile(users_df: DataFrame, log: HotKeySplit) -> DataFrame:
    """Add the ten ``PROFILE_COLUMNS`` to ``users_df``, filling missing values with -1."""
    profiles_df = log.per_key(
        partial(_aggregate_profile, small_groups=True), _aggregate_profile
    )
    return attach_features(users_df, profiles_df, ["user_id"], MISSING)


def with_user_folds(clicks_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Inner join clicks to the user roster, adding each user's labels and ``fold``."""
    return clicks_df.join(
        roster_df.select("user_id", "age", "gender", "fold"), "user_id"
    )


def build_feature_table(
    log: HotKeySplit, roster_df: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Build 70 features per user: the activity profile and out-of-fold target encodings of their clicks.

    The encodings are the share of each age and gender among the other folds' visitors of a creative,
    ad, product, advertiser or industry, averaged over the creatives that the user visited.
    """
    visits_df = log.transform(lambda df: df.select("user_id", *ENCODED_FIELDS)).per_key(
        lambda df: df.distinct()
    )
    visits_df = with_indicators(materialize(with_user_folds(visits_df, roster_df)))
    encodings_df = target_encoding.oof_entity_features(
        visits_df, "user_id", ENCODED_FIELDS, INDICATORS, num_folds
    )
    return attach_features(
        with_activity_profile(roster_df.select("user_id"), log),
        encodings_df,
        ["user_id"],
        MISSING,
    )


def build_audience_vectors(
    clicks_df: DataFrame, roster_df: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Build a standardised out-of-fold target encoding ``vector`` per ``field``, ``token`` and ``fold`` from cleaned clicks."""
    labelled_df = with_indicators(with_user_folds(clicks_df, roster_df))
    vectors_df = target_encoding.oof_value_vectors(
        labelled_df, ENCODED_FIELDS, INDICATORS, num_folds
    )
    return vectors_df.selectExpr("field", "string(value) AS token", "fold", "vector")


def first_clicks_per_user(
    log: HotKeySplit, users_df: DataFrame, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each user's first ``max_length`` distinct clicks and their ``position``, inner joined to ``users_df``."""
    first_clicks_df = log.per_key(
        lambda df: top_n_per_key(df.distinct(), ["user_id"], CLICK_ORDER, max_length)
    )
    return first_clicks_df.join(users_df, "user_id")


def token_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Load the pretrained token embeddings and return them with their dimension."""
    vectors_df = read_table(spark, folder, "token_vectors")
    return vectors_df, vector_width(vectors_df) or DEFAULT_VECTOR_WIDTH


def train_token_vectors(
    log: HotKeySplit, users_df: DataFrame, model: SkipGram = SkipGram()
) -> DataFrame:
    """Train skip-gram token embeddings for each sequence field, treating each user's click history as a sentence."""
    chunks_df = sequence_pieces(log, CLICK_ORDER, SEQUENCE_FIELDS).join(
        users_df, "user_id", "left_semi"
    )
    stack_args = ", ".join(
        f"'{field}', cast({field} AS array<bigint>)" for field in SEQUENCE_FIELDS
    )
    unpivot_sql = f"stack({len(SEQUENCE_FIELDS)}, {stack_args}) AS (field, tokens)"
    vectors_df = model.fit(chunks_df.selectExpr("user_id AS key", "piece", unpivot_sql))
    return vectors_df.withColumn("token", col("token").cast("string"))


def _arrays_to_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: expr(f"array_join(cast({name} AS array<string>), ' ')")
            for name in columns
        }
    )


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten aggregate features describing each user's click volume and diversity."""
    inputs = ClickInputs.from_tables(spark, folder)
    return with_activity_profile(inputs.user_ids(), inputs.log_by_user())


def user_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dense model features for every user; see ``build_feature_table``."""
    inputs = ClickInputs.from_tables(spark, folder)
    return build_feature_table(inputs.log_by_user(), inputs.roster())


def user_click_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's full click history as eight aligned token sequences in chronological order."""
    inputs = ClickInputs.from_tables(spark, folder)
    chunks_df = sequence_pieces(inputs.log_by_user(), CLICK_ORDER, SEQUENCE_FIELDS)
    return attach_features(
        inputs.user_ids(),
        sequence_texts(chunks_df, "user_id", SEQUENCE_FIELDS),
        ["user_id"],
    )


def oof_target_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-of-fold age and gender distribution for each ad attribute value and fold."""
    inputs = ClickInputs.from_tables(spark, folder)
    visit_keys = ["user_id", "creative_id"]
    click_count = inputs.log.count()
    visits_df = repartition_for_aggregation(
        fill_click_nulls(inputs.log).select(*visit_keys), click_count, *visit_keys
    ).distinct()
    visits_df = with_ad_fields(
        with_user_folds(visits_df, inputs.roster().filter("labelled")).drop("user_id"),
        inputs.catalog,
    )
    labelled_df = with_indicators(
        repartition_for_aggregation(visits_df, click_count, *ENCODED_FIELDS, "fold")
    )
    return target_encoding.oof_target_table(
        labelled_df, ENCODED_FIELDS, INDICATORS, FOLDS
    )


def oof_token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's clicks as sequences of tokens that combine an ad attribute with the user's fold."""
    inputs = ClickInputs.from_tables(spark, folder)
    folds_df = inputs.roster().select("user_id", "fold")
    token_exprs = {
        f"{field}_fold": transform(
            field, lambda value: target_encoding.fold_token(value, FOLDS)
        )
        for field in ENCODED_FIELDS
    }
    chunks_df = sequence_pieces(inputs.log_by_user(), CLICK_ORDER, ENCODED_FIELDS).join(
        folds_df, "user_id"
    )
    return attach_features(
        folds_df,
        sequence_texts(
            chunks_df.withColumns(token_exprs), "user_id", list(token_exprs)
        ),
        ["user_id"],
    )


def oof_token_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a standardised target encoding vector per (attribute, fold) token as text, and read it back."""
    inputs = ClickInputs.from_tables(spark, folder)
    output = output or scratch_folder(spark, "audience-vectors")
    clicks_df = with_indicators(with_user_folds(inputs.clean_clicks(), inputs.roster()))
    vectors_df = target_encoding.oof_value_vectors(
        clicks_df, ENCODED_FIELDS, INDICATORS, FOLDS
    )
    write_embedding_text(
        vectors_df.withColumn("token", target_encoding.fold_token("value", FOLDS)),
        output,
    )
    return read_embedding_text(spark, output, "double").select(
        "field", "token", *array_to_columns("vector", INDICATORS)
    )


def token_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a vocabulary that assigns a contiguous id to every token of the eight sequence fields."""
    return build_vocabulary(
        ClickInputs.from_tables(spark, folder).clean_clicks(), SEQUENCE_FIELDS
    )


def padded_model_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each user's padded token ids, mask and embedding matrix; return the ids and mask as strings."""
    inputs, (vectors_df, dim) = ClickInputs.from_tables(spark, folder), token_vectors(
        spark, folder
    )
    users_df = inputs.user_ids()
    write_options = matrix_options(SEQUENCE_LENGTH * len(SEQUENCE_FIELDS) * dim)
    with bounded_tasks(spark, inputs.log.count()):
        clicks_df = first_clicks_per_user(inputs.log_by_user(), users_df)
        padded_df = pad_sequences(
            users_df,
            clicks_df,
            "user_id",
            SEQUENCE_FIELDS,
            vectors_df,
            dim,
            SEQUENCE_LENGTH,
        )
        staged_df = stage_table(
            padded_df, output or scratch_folder(spark, "padded-inputs"), **write_options
        )
    return _arrays_to_strings(
        staged_df.drop("matrix"),
        ["mask", *(f"ids_{field}" for field in SEQUENCE_FIELDS)],
    )


def padded_audience_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the second set of model inputs: per click, five target encoding vectors followed by the raw day and click count.

    Every user gets a padded ``matrix`` and its ``mask``. Return the non-padding positions from the written table, one row per field.
    """
    clicks_df, roster_df = ClickInputs.from_tables(
        spark, folder
    ).stored_clicks_and_roster()
    first_clicks_df = materialize(
        first_clicks_per_user(
            HotKeySplit.of(clicks_df, "user_id"), roster_df.select("user_id", "fold")
        )
    )
    vectors_df = build_audience_vectors(clicks_df, roster_df)
    dim = len(INDICATORS)
    padded_df = pad_sequences(
        roster_df,
        first_clicks_df,
        "user_id",
        ENCODED_FIELDS,
        vectors_df,
        dim,
        SEQUENCE_LENGTH,
        NUMERIC_FIELDS,
    )
    output = output or scratch_folder(spark, "padded-audiences")
    write_options = matrix_options(
        SEQUENCE_LENGTH * (len(ENCODED_FIELDS) * dim + len(NUMERIC_FIELDS))
    )
    staged_df = stage_table(
        padded_df.select("user_id", "length", "mask", "matrix"), output, **write_options
    )

    exploded_df = staged_df.select(
        "user_id",
        "length",
        expr("posexplode(slice(matrix, 1, length)) AS (position, numbers)"),
    )
    stack_args = ", ".join(
        f"'{name}', slice(numbers, {index * dim + 1}, {dim})"
        for index, name in enumerate(ENCODED_FIELDS)
    )
    raw_features_sql = (
        f"slice(numbers, -{len(NUMERIC_FIELDS)}, {len(NUMERIC_FIELDS)}) AS raw"
    )
    unpivoted_df = exploded_df.selectExpr(
        "*",
        raw_features_sql,
        f"stack({len(ENCODED_FIELDS)}, {stack_args}) AS (field, audience)",
    )
    feature_cols = *array_to_columns("audience", INDICATORS), *array_to_columns(
        "raw", NUMERIC_FIELDS
    )
    return unpivoted_df.select("user_id", "position", "field", "length", *feature_cols)


def pool_click_embeddings(
    inputs: ClickInputs, vectors_df: DataFrame, dim: int, *, side_by_side: bool = False
) -> DataFrame:
    """Pool the token embeddings of each user's first clicks into ``mean`` and ``max`` arrays; see ``pool_sequences``."""
    with bounded_tasks(vectors_df.sparkSession, inputs.log.count()):
        clicks_df = materialize(
            first_clicks_per_user(inputs.log_by_user(), inputs.user_ids()).drop(
                "position"
            )
        )
    pooled_df = pool_sequences(
        clicks_df,
        "user_id",
        SEQUENCE_FIELDS,
        vectors_df,
        dim,
        side_by_side=side_by_side,
    )
    release(clicks_df)
    return pooled_df


def pooled_sequence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of ``pool_click_embeddings`` flattened to one column per array element."""
    vectors_df, dim = token_vectors(spark, folder)
    mean_cols, max_cols = (
        array_to_columns(name, [f"{name}_{index}" for index in range(dim)])
        for name in ("mean", "max")
    )
    pooled_df = pool_click_embeddings(
        ClickInputs.from_tables(spark, folder), vectors_df, dim
    )
    return pooled_df.select("user_id", "field", "length", *mean_cols, *max_cols)


def embedding_text_exchange(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the token embeddings in word2vec text format and read them back."""
    output, (vectors_df, dim) = output or scratch_folder(
        spark, "token-vectors"
    ), token_vectors(spark, folder)
    write_embedding_text(vectors_df, output)
    vector_cols = array_to_columns("vector", [f"v{index}" for index in range(dim)])
    return read_embedding_text(spark, output).select(
        "field", "token", "header_count", "header_dim", *vector_cols
    )


def sequence_embeddings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and write skip-gram token embeddings for each sequence field, treating each user's click history as a sentence."""
    inputs = ClickInputs.from_tables(spark, folder)
    vectors_df = train_token_vectors(inputs.log_by_user(), inputs.user_ids())
    return stage_table(
        vectors_df, output or scratch_folder(spark, "embeddings"), ["field"]
    )
