"""Tokenization, TF-IDF and hierarchical clustering of document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, explode_outer, size

from sparkmine.clustering.hierarchy import cluster_distances
from sparkmine.functions.text import tokenize
from sparkmine.operators.cooccurrence import (
    build_cooccurrence_matrix,
    cosine_distances,
    tfidf,
)
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import with_global_index
from sparkmine.runtime import materialize, repartition_by
from sparkmine.sources.tables import read_table

COLLECTION_KEY = ("lang", "source")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into lowercase tokens with punctuation removed."""
    documents_df = read_table(spark, folder, "documents", spread=True)
    return documents_df.select("doc_id", tokenize("text").alias("words")).selectExpr(
        "doc_id",
        "array_join(words, ' ') AS tokens",
        "size(words) AS n_tokens",
        "try_element_at(words, 1) AS first_token",
        "try_element_at(words, -1) AS last_token",
    )


def document_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unsmoothed TF-IDF of each term in each document."""
    # Repartition the raw text so the term counts need no shuffle; shuffling the counts costs several times more.
    documents_df = repartition_by(
        read_table(spark, folder, "documents"), "doc_id"
    ).withColumn("words", tokenize("text"))
    terms_df = documents_df.withColumn("row_total", size("words")).withColumn(
        "term", explode_outer("words")
    )
    counts_df = materialize(
        build_cooccurrence_matrix(
            terms_df.filter("term IS NOT NULL"), ["doc_id", "row_total"], "term"
        )
    )
    return tfidf(counts_df, "doc_id", "term").drop("row_total")


def corpus_dendrogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a Ward-linkage dendrogram of the (language, source) collections using TF-IDF cosine distance."""
    documents_df = read_table(spark, folder, "documents", spread=True).dropna(
        subset=COLLECTION_KEY
    )
    leaves_df = with_global_index(
        documents_df.select(*COLLECTION_KEY).distinct(), COLLECTION_KEY, "leaf"
    )
    terms_df = lookup_join(documents_df, leaves_df, COLLECTION_KEY).select(
        "leaf", explode(tokenize("text")).alias("term")
    )
    counts_df = materialize(build_cooccurrence_matrix(terms_df, "leaf", "term"))
    distances_df = cosine_distances(
        materialize(tfidf(counts_df, "leaf", "term")), "leaf", "term", "tfidf"
    )
    leaf_names_df = leaves_df.selectExpr(
        "leaf AS left_id", "lang AS first_lang", "source AS first_source"
    )
    merges_df = lookup_join(
        cluster_distances(distances_df, [], ["ward"]), leaf_names_df, "left_id"
    )
    return merges_df.select(
        "node",
        "left_node",
        "right_node",
        "distance",
        "size",
        "first_lang",
        "first_source",
    )
