"""The command line: one sub-command per job that reads and writes folders."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from sparkmine.clustering.linkage import LINKAGES
from sparkmine.clustering.metrics import METRICS
from sparkmine.clustering.stored_trees import cluster_table, cut_stored_tree
from sparkmine.plans import (
    churn,
    churn_risk,
    churn_selection,
    click_updates,
    clicks,
    demographics,
    image_training,
    images,
    new_users,
    predictions,
    specimens,
    training_logs,
)
from sparkmine.plans.queries import QUERIES
from sparkmine.session import build_session
from sparkmine.sources.images import scan_pictures
from sparkmine.sources.logs import scan_run_files
from sparkmine.sources.predictions import scan_predictions
from sparkmine.sources.tables import read_table, stage_table
from sparkmine.streaming.kmeans import site_centroid_stream
from sparkmine.streaming.pictures import picture_score_stream
from sparkmine.streaming.training_monitor import epoch_loss_stream
from sparkmine.streaming.user_profiles import user_profile_stream

Options = argparse.Namespace


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a query over a folder of Parquet tables and store its result."""
    return stage_table(QUERIES[options.name](spark, options.source), options.output)


def _preprocess(spark: SparkSession, options: Options) -> DataFrame:
    """Turn raw click, ad and user CSV files into clean tables."""
    return clicks.preprocess(
        clicks.ClickInputs.from_csv(spark, options.source), options.output
    ).clicks


def _build_training_config(options: Options) -> demographics.Training:
    return demographics.Training(
        *(getattr(options, setting.name) for setting in fields(demographics.Training))
    )


def _demographics(spark: SparkSession, options: Options) -> DataFrame | None:
    """Go from raw click files to the age and gender submission; a restart skips finished stages."""
    return demographics.predict_demographics(
        spark,
        options.source,
        options.output,
        options.stop_after,
        _build_training_config(options),
        options.learn_vectors,
    )


def _train_folds(spark: SparkSession, options: Options) -> DataFrame:
    """Train the age and gender models of chosen folds from a folder of tables."""
    return demographics.demographic_fold_training(
        spark,
        options.source,
        options.output,
        options.folds,
        _build_training_config(options),
    )


def _learn_and_predict(spark: SparkSession, options: Options) -> DataFrame:
    """Learn token vectors from a folder of tables, train all folds on them, and write the submission."""
    return demographics.demographics_from_learned_embeddings(
        spark, options.source, options.output, _build_training_config(options)
    )


def _fit_user_model(spark: SparkSession, options: Options) -> None:
    """Fit one age and gender model to all labelled users of a folder of tables, and save it with all that it needs."""
    inputs = clicks.ClickInputs.from_tables(spark, options.source)
    settings = _build_training_config(options)
    users = inputs.roster(settings.fold_count)
    vectors = read_table(spark, options.source, "token_vectors")
    new_users.fit_user_model(
        inputs.clean_clicks(),
        users.filter("labelled"),
        vectors,
        options.output,
        settings,
    )


def _score_users(spark: SparkSession, options: Options) -> DataFrame:
    """Predict the age and gender of the users in clicks.csv, from ads.csv and a saved model alone."""
    return new_users.score_new_users(
        spark, options.source, options.saved, options.output
    )


def _ensemble(spark: SparkSession, options: Options) -> DataFrame:
    """Average a folder of prediction files into a submission."""
    return predictions.write_submission(
        scan_predictions(spark, options.source), options.output
    )


def _merge_clicks(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the click log's weekly deliveries into a stored table."""
    return click_updates.merge_deliveries(
        read_table(spark, options.source, "click_log"), options.output
    )


def _refresh_users(spark: SparkSession, options: Options) -> DataFrame:
    """Bring a stored user table up to date with the clicks that have arrived."""
    store = click_updates.open_user_table(spark, options.output)
    inputs = clicks.ClickInputs.from_tables(spark, options.source)
    click_updates.refresh_user_features(store, inputs, options.through_day)
    return store.read()


def _churn(spark: SparkSession, options: Options) -> DataFrame:
    """Cross-validate churn models on a folder of feature files."""
    inputs = churn.ChurnInputs.from_csv(spark, options.source)
    switches = {
        "redo": options.redo,
        "append": options.append,
        "changes": options.settings,
    }
    return churn.compare_models(
        inputs, options.output, options.models, options.feature_sets, **switches
    )


def _churn_select(spark: SparkSession, options: Options) -> DataFrame:
    """Cross-validate and save candidate churn models, or score users with the one that an earlier run chose."""
    if options.saved is not None:
        return stage_table(
            churn_selection.score_with_chosen(spark, options.source, options.saved),
            options.output,
        )
    inputs = churn.ChurnInputs.from_tables(spark, options.source)
    return churn_selection.select_model(
        inputs, options.feature_set, options.candidates, options.output
    )


def _churn_risk(spark: SparkSession, options: Options) -> DataFrame:
    """Rank all users by their risk of leaving, with a new model or a saved one."""
    if options.saved is None:
        return churn_risk.churn_risk_scoring(
            spark, options.source, options.output, options.model, options.settings
        )
    ranked = churn_risk.score_risk(
        read_table(spark, options.source, "churn_features"), options.saved
    )
    return stage_table(ranked, f"{options.output}/scores")


def _dbscan(spark: SparkSession, options: Options) -> DataFrame:
    """Label the id,x,y lines of a text file with their density clusters."""
    labelled = specimens.cluster_point_file(
        spark, options.source, options.eps, options.min_points
    )
    return stage_table(labelled, options.output)


def _tree(spark: SparkSession, options: Options) -> DataFrame:
    """Store the exact merge tree of a Parquet table of vectors, and cut it into clusters."""
    rows = spark.read.parquet(options.source).withColumnRenamed(
        options.vector_column, "features"
    )
    choices = options.metric, options.linkage, options.clusters
    found = cluster_table(rows, options.id_column, *choices, f"{options.output}/tree")
    return stage_table(found, f"{options.output}/clusters")


def _cut_tree(spark: SparkSession, options: Options) -> DataFrame:
    """Cut a stored merge tree into another number of clusters."""
    return stage_table(
        cut_stored_tree(spark, options.source, options.clusters), options.output
    )


def _loss_points(spark: SparkSession, options: Options) -> DataFrame:
    """Parse a folder of EXPERIMENT/RUN.log files into a table of loss points."""
    return training_logs.write_loss_points(
        scan_run_files(spark, options.source), options.output
    )


def _train_images(spark: SparkSession, options: Options) -> DataFrame:
    """Train an image classifier on train/ and test/ batch files, and classify the test images."""
    classifier = image_training.ImageClassifier(
        spark,
        options.source,
        options.output,
        options.epochs,
        options.learning_rate,
        options.batch_size,
    )
    if not options.test_only:
        classifier.train(options.resume)
    return stage_table(classifier.test(), f"{options.output}/test_predictions")


def _list_pictures(spark: SparkSession, options: Options) -> DataFrame:
    """Say of every file in a folder whether it is a picture that can be scored."""
    return stage_table(images.picture_inventory(spark, options.source), options.output)


def _score_pictures(spark: SparkSession, options: Options) -> DataFrame:
    """Classify the pictures of a folder with the stored network."""
    weights = images.load_stored_network(
        read_table(spark, options.tables, "model_weights")
    )
    return stage_table(
        images.score_pictures(scan_pictures(spark, options.source), "path", weights),
        options.output,
    )


def _stream(spark: SparkSession, options: Options) -> DataFrame | None:
    """Keep a table current from the files that arrive in a folder."""
    source, output = options.source, options.output
    stream = {
        "profiles": lambda: user_profile_stream(
            source, read_table(spark, options.tables, "ad_catalog"), output
        ),
        "losses": lambda: epoch_loss_stream(spark, source, output),
        "centroids": lambda: site_centroid_stream(spark, source, output),
        "pictures": lambda: picture_score_stream(
            source, read_table(spark, options.tables, "model_weights"), output
        ),
    }[options.kind]()
    if options.every is None:
        return stream.catch_up()
    stream.start(processingTime=options.every).awaitTermination()
    return None


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands."""
    parser = argparse.ArgumentParser(prog="sparkmine", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable[[SparkSession, Options], DataFrame | None],
    ) -> Callable[..., object]:
        own = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        own.add_argument("source", help="where the input lies")
        own.add_argument("output", help="where the result goes")
        own.set_defaults(job=job)
        return own.add_argument

    for job in (_preprocess, _ensemble, _merge_clicks, _loss_points, _list_pictures):
        command(job)
    command(_query)("--name", required=True, choices=sorted(QUERIES))
    command(_refresh_users)("--through-day", type=int, required=True)
    command(_cut_tree)("--clusters", type=int, required=True)
    command(_score_users)("--saved", required=True, help="the output of fit-user-model")
    command(_score_pictures)(
        "--tables", required=True, help="the folder with the model_weights table"
    )

    training = {
        job: command(job)
        for job in (_demographics, _train_folds, _learn_and_predict, _fit_user_model)
    }
    for option in training.values():
        for setting in fields(demographics.Training):
            option(
                f"--{setting.name.replace('_', '-')}",
                type=type(setting.default),
                default=setting.default,
            )
    training[_demographics](
        "--stop-after", choices=demographics.STAGES, default=demographics.STAGES[-1]
    )
    training[_demographics](
        "--learn-vectors",
        action="store_true",
        help="learn the token vectors from the clicks",
    )
    training[_train_folds](
        "--folds",
        type=int,
        nargs="+",
        default=(),
        help="the folds to train; by default all",
    )

    option = command(_churn_risk)
    option("--model", choices=churn.MODELS, default="logistic")
    option(
        "--settings",
        type=json.loads,
        help='changes to the usual settings, such as {"trees": 200}',
    )
    option(
        "--saved", help="the model folder of an earlier run; no labels are needed then"
    )

    option = command(_churn)
    option("--models", nargs="+", choices=churn.MODELS, default=list(churn.MODELS))
    option(
        "--feature-sets",
        nargs="+",
        choices=churn.FEATURE_SETS,
        default=list(churn.FEATURE_SETS),
    )
    option(
        "--settings",
        type=json.loads,
        help='changes by model, such as {"mlp": {"hidden": 32}}',
    )
    option("--redo", action="store_true", help="fit again what is already finished")
    option("--append", action="store_true", help="keep these models' earlier metrics")

    option = command(_churn_select)
    usual = [(model, {}) for model in churn.MODELS]
    option(
        "--candidates",
        type=json.loads,
        default=usual,
        help='such as [["mlp", {"hidden": 32}], ["logistic", {}]]',
    )
    option("--feature-set", choices=churn.FEATURE_SETS, default="diff")
    option(
        "--saved",
        help="the output of an earlier run, whose chosen models then score all users",
    )

    option = command(_tree)
    option("--metric", choices=METRICS, default="euclidean")
    option("--linkage", choices=LINKAGES, default="ward")
    option("--clusters", type=int, required=True)
    option("--id-column", default="id")
    option("--vector-column", default="features")

    option = command(_dbscan)
    option("--eps", type=float, default=specimens.RADIUS)
    option("--min-points", type=int, default=2)

    option = command(_train_images)
    option("--epochs", type=int, default=image_training.ImageClassifier.epochs)
    option(
        "--learning-rate",
        type=float,
        default=image_training.ImageClassifier.learning_rate,
    )
    option("--batch-size", type=int, default=image_training.ImageClassifier.batch_size)
    option("--resume", action="store_true", help="go on from the saved checkpoint")
    option(
        "--test-only",
        action="store_true",
        help="only classify the test images with the saved checkpoint",
    )

    option = command(_stream)
    option(
        "--kind", required=True, choices=["profiles", "losses", "centroids", "pictures"]
    )
    option(
        "--tables",
        default=".",
        help="the folder with ad_catalog (profiles) or model_weights (pictures)",
    )
    option(
        "--every",
        help="keep running with this interval, such as '1 minute'; by default, catch up and stop",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(name)s %(message)s")
    logging.getLogger("sparkmine").setLevel(logging.INFO)
    result = options.job(build_session(options.master), options)
    if result is not None:
        result.show()
