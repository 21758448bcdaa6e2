"""Score documents with an n-gram model trained on the corpus itself, smoothed by deleted interpolation.

The model follows Jelinek and Mercer (1980). With ``f`` the relative frequency of a token given its
context, each order interpolates its own estimate with the next lower order, down to a uniform distribution:

    P_n = weight * f_n + (1 - weight) * P_(n-1)        P_0 = 1 / (distinct tokens + 1)

Each weight depends on the order and on the context's count bucket: 0, 1, 2-3, 4-7, and so on. A subset of
the training documents is deleted from the counts, and expectation-maximisation (EM) fits the weights that
maximise its likelihood under the retained counts. Scoring then uses all training counts.

Counts are never pruned or collected on one node: each shard of the n-gram key space aggregates its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod, xxhash64

from sparkmine.functions.arrays import to_numpy
from sparkmine.llm.batches import decode_varints, to_list_array, encode_varints
from sparkmine.llm.blocks import (
    build_block_requests,
    join_block_responses,
    assign_shards,
    find_shard_offsets,
    store_blocks,
)
from sparkmine.llm.documents import store, texts
from sparkmine.llm.ngrams import Ngrams, factorize_keys
from sparkmine.llm.words import EncodedWords, spaced_words
from sparkmine.operators.joins import union_all
from sparkmine.runtime import parallelism, release

BLOCK_BYTES = 8 << 20
TOKENS_PER_SHARD = 1 << 20
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDO_COUNT = 0.1
MAX_EM_STEPS = 50
# EM stops when a step improves the mean log10 probability per token by less than this.
EM_TOLERANCE = 2e-4
_NUM_BUCKETS = 64
# Each n-gram is counted over all training documents, and separately over the deleted subset.
_COUNTED_SPLITS = ("training", "deleted")
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class _CorpusSize(NamedTuple):
    """Token and document counts, which serve as the counts of the empty and start-of-text contexts."""

    tokens: int
    texts: int


def _build_count_requests(
    size: int, shards: int, rows: pa.RecordBatch, words: EncodedWords
) -> dict:
    ngrams = Ngrams(words, size)
    keys, key_indices = factorize_keys(ngrams.keys[size])
    counts = [
        np.bincount(
            key_indices[ngrams.per_token(to_numpy(rows[split]))], minlength=len(keys)
        )
        for split in _COUNTED_SPLITS
    ]
    shard_ids, offsets = find_shard_offsets(assign_shards(keys, shards))
    encoded_counts = encode_varints(
        np.column_stack(counts).ravel(), offsets * len(_COUNTED_SPLITS)
    )
    return {
        "shard": shard_ids,
        "keys": to_list_array(keys, offsets),
        "counts": encoded_counts,
    }


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return corpus counts for each request. The first row also holds the shard's distinct training n-gram count."""
    keys = requests["keys"].combine_chunks()
    _, key_indices = factorize_keys(keys.flatten().to_numpy())
    counts = decode_varints(requests["counts"]).reshape(-1, len(_COUNTED_SPLITS))
    totals = np.column_stack(
        [
            np.bincount(key_indices, split_counts).astype(np.int64)
            for split_counts in counts.T
        ]
    )
    distinct_counts = np.zeros(requests.num_rows, np.int64)
    distinct_counts[0] = np.count_nonzero(totals[:, 0])
    offsets = keys.offsets.to_numpy() - keys.offsets[0].as_py()
    encoded_counts = encode_varints(
        totals[key_indices].ravel(), offsets * len(_COUNTED_SPLITS)
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": encoded_counts,
            "types": distinct_counts,
        }
    )


def _lookup_corpus_counts(blocks: DataFrame, size: int, shards: int) -> DataFrame:
    """Look up the corpus counts of each block's distinct n-grams of ``size`` tokens, in key order."""
    request_fn = partial(_build_count_requests, size, shards)
    requests = build_block_requests(
        blocks, request_fn, "shard bigint, keys array<bigint>, counts binary"
    )
    schema = "block bigint, shard bigint, counts binary, types bigint"
    return store(
        requests.groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, schema)
        .withColumn("size", lit(size))
    )


def _iter_ngram_estimates(
    ngrams: Ngrams,
    replies: pa.RecordBatch,
    corpus_size: _CorpusSize,
    without_deleted: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-token n-gram counts, relative frequencies and context buckets for each order, starting at 1.

    Every occurrence of a context is followed by exactly one token, so its count equals that of the
    (n-1)-gram ending at the previous token.
    """
    context_counts = np.full(len(ngrams.keys[1]), corpus_size.tokens)
    for size, keys in ngrams.keys.items():
        encoded_counts = replies["counts"].filter(to_numpy(replies["size"]) == size)
        training_counts, deleted_counts = (
            decode_varints(encoded_counts).reshape(-1, len(_COUNTED_SPLITS)).T
        )
        counts = (
            training_counts - deleted_counts if without_deleted else training_counts
        )[factorize_keys(keys)[1]]
        yield counts, counts / np.maximum(context_counts, 1), np.frexp(context_counts)[
            1
        ]
        context_counts = ngrams.previous(counts, corpus_size.texts)


def _count_deleted_events(
    order: int,
    retained: _CorpusSize,
    rows: pa.RecordBatch,
    words: EncodedWords,
    replies: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    ngrams, columns = Ngrams(words, order), {}
    is_deleted = ngrams.per_token(to_numpy(rows["deleted"]))
    for index, (_, frequencies, buckets) in enumerate(
        _iter_ngram_estimates(ngrams, replies, retained, without_deleted=True)
    ):
        columns |= {
            f"frequency_{index}": frequencies[is_deleted].astype(np.float32),
            f"bucket_{index}": buckets[is_deleted],
        }
    yield pa.record_batch(columns)


def _expectation_step(
    events: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute, per order and bucket, the expected number of tokens emitted by that order and reaching that order.

    A token reaches an order if no higher order emits it. Also returns the mean log10 probability per token.
    """
    orders = range(len(weights))
    for n in orders:
        events = events.withColumn(
            f"weight_{n}",
            expr(f"array({'D, '.join(map(str, weights[n]))}D)[bucket_{n}]"),
        )
        lower_order_col = f"mixed_{n - 1}" if n else "lowest"
        events = events.withColumn(
            f"mixed_{n}",
            expr(f"weight_{n} * frequency_{n} + (1 - weight_{n}) * {lower_order_col}"),
        )
    agg_exprs = [
        f"sum(tokens * log10(mixed_{orders[-1]})) AS score",
        "sum(tokens) AS total",
    ]
    for n in orders:
        backoff_expr = " * ".join(
            [
                f"tokens / mixed_{orders[-1]}",
                *(f"(1 - weight_{higher})" for higher in orders[n + 1 :]),
            ]
        )
        agg_exprs += [
            f"sum({backoff_expr} * weight_{n} * frequency_{n}) AS drawn_{n}",
            f"sum({backoff_expr} * mixed_{n}) AS reach_{n}",
        ]
    totals = (
        events.groupBy(*(f"bucket_{n}" for n in orders))
        .agg(*map(expr, agg_exprs))
        .toArrow()
        .to_pandas()
    )
    emitted_counts, reached_counts = (
        np.array(
            [
                np.bincount(totals[f"bucket_{n}"], totals[f"{name}_{n}"], _NUM_BUCKETS)
                for n in orders
            ]
        )
        for name in ("drawn", "reach")
    )
    return (
        emitted_counts,
        reached_counts,
        totals["score"].sum() / max(totals["total"].sum(), 1),
    )


def _maximization_step(
    emitted_counts: np.ndarray, reached_counts: np.ndarray
) -> np.ndarray:
    """Re-estimate the mixture weights from the expected counts.

    Each bucket is smoothed with one pseudo-count at the previous bucket's weight, so empty buckets
    inherit that weight and no fitted weight reaches 0 or 1. Unseen contexts have weight 0.
    """
    weights = np.zeros(emitted_counts.shape)
    prior = 0.5
    for bucket in range(1, _NUM_BUCKETS):
        weights[:, bucket] = prior = np.clip(
            (emitted_counts[:, bucket] + prior) / (reached_counts[:, bucket] + 1),
            1e-6,
            1 - 1e-6,
        )
    return weights


def _fit_mixture_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit the mixture weights by order and bucket with EM. Each step runs one aggregation over the event counts."""
    weights = _maximization_step(*np.zeros((2, order, _NUM_BUCKETS)))
    best_score = -math.inf
    for _ in range(MAX_EM_STEPS):
        emitted_counts, reached_counts, score = _expectation_step(events, weights)
        weights = _maximization_step(emitted_counts, reached_counts)
        if score - best_score < EM_TOLERANCE:
            break
        best_score = score
    return weights


def _score_block(
    weights: np.ndarray,
    training: _CorpusSize,
    vocabulary: int,
    rows: pa.RecordBatch,
    words: EncodedWords,
    replies: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    ngrams = Ngrams(words, len(weights))
    probs = 1 / (vocabulary + 1)
    unigram_counts = None
    for bucket_weights, (counts, frequencies, buckets) in zip(
        weights, _iter_ngram_estimates(ngrams, replies, training)
    ):
        probs = probs + bucket_weights[buckets] * (frequencies - probs)
        unigram_counts = counts if unigram_counts is None else unigram_counts
    baseline_probs = (unigram_counts + BASELINE_PSEUDO_COUNT) / (
        training.tokens + BASELINE_PSEUDO_COUNT * (vocabulary + 1)
    )
    yield pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "held_out": ~to_numpy(rows["training"]),
            "n_tokens": ngrams.lengths,
            "n_known": ngrams.per_text(np.sign(unigram_counts)),
            "base_score": ngrams.per_text(np.log10(baseline_probs)),
            "score": ngrams.per_text(np.log10(probs)),
        }
    )


def _sizes(blocks: DataFrame) -> list[_CorpusSize]:
    """Return the sizes of the full corpus, the training set, and the retained (non-deleted) training set."""
    predicates = ("true", "training", "training AND NOT deleted")
    agg_exprs = [
        f"struct(coalesce(sum(n_words + 1) FILTER (WHERE {predicate}), 0), count_if({predicate}))"
        for predicate in predicates
    ]
    return [
        _CorpusSize(*size)
        for size in blocks.selectExpr("inline(rows)").selectExpr(*agg_exprs).first()
    ]


def score_with_deleted_interpolation(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    delete_one_in: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and score all rows with it.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended to each document.
    One in ``delete_one_in`` training documents, selected by hash, is used to fit the weights.

    Returns ``doc_id``; ``held_out``, true where ``is_training`` is false or null; ``n_tokens``; ``n_known``,
    the number of in-vocabulary tokens; ``train_tokens``, the token count of the training set; ``base_score``,
    the log10 probability under additively smoothed unigrams; and ``score``, the log10 probability under the model.

    Null or empty text consists of the end token only. Duplicate rows are each counted. Held-out rows do not
    affect other rows. With no training rows, every token maps to the unknown token and both scores are 0.
    """
    spark = documents.sparkSession
    text_df = texts(documents, coalesce(is_training, lit(False)).alias("training"))
    is_deleted = col("training") & (
        pmod(xxhash64("doc_id", "text_hash"), lit(delete_one_in)) == 0
    )
    blocks = store_blocks(
        text_df.withColumn("deleted", is_deleted).drop("text_hash"),
        spaced_words,
        block_bytes,
    )
    corpus_size, training_size, retained_size = _sizes(blocks)

    num_shards = max(parallelism(spark), math.ceil(corpus_size.tokens / shard_tokens))
    counts_by_order = [
        _lookup_corpus_counts(blocks, size, num_shards) for size in range(1, order + 1)
    ]
    vocabulary_size = counts_by_order[0].agg(F.sum("types")).first()[0] or 0
    responses = union_all(counts_by_order).drop("types")

    event_schema = ", ".join(
        f"frequency_{index} float, bucket_{index} int" for index in range(order)
    )
    events = join_block_responses(
        blocks,
        responses,
        partial(_count_deleted_events, order, retained_size),
        event_schema,
    )
    events = store(events.groupBy(*events.columns).agg(count("*").alias("tokens")))
    weights = _fit_mixture_weights(
        events.withColumn("lowest", lit(1 / (vocabulary_size + 1))), order
    )
    release(events)

    scores = join_block_responses(
        blocks,
        responses,
        partial(_score_block, weights, training_size, vocabulary_size),
        _SCORE_SCHEMA,
    )
    train_tokens = lit(training_size.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
