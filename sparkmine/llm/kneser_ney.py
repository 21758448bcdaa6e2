"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), scored through sharded count lookups.

The highest order uses raw counts, and each lower order uses continuation counts (distinct tokens preceding an n-gram).
Every order has separate discounts for counts of 1, 2 and 3+, and passes the discounted mass to the next lower order:

    P_n = (count - discount + discounted_mass * P_(n-1)) / total        P_0 = 1 / (distinct tokens + 1)

The model stores only counts. Each block of texts looks up its distinct n-grams in the shards of the count table and
computes probabilities from the responses. Returning counts rather than precomputed weights allows leave-one-out
scoring: a training text's own contribution is subtracted, as if the model had never seen it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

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
from sparkmine.llm.key_filter import BloomFilter
from sparkmine.llm.ngrams import Ngrams, factorize_keys, start_context_key
from sparkmine.llm.words import (
    KEY_MULTIPLIER,
    EncodedWords,
    spaced_words,
    iter_word_blocks,
)
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.runtime import parallelism, release, repartition_by

BLOCK_BYTES = 4 << 20
NGRAMS_PER_SHARD = 1 << 19
# Each shard is replicated so that one task serves lookups for about this many tokens at most.
TOKENS_PER_TASK = 1 << 23
# Blocks are processed in up to this many waves, so only one wave's requests and responses are on disk at a time.
NUM_WAVES = 4
# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# An n-gram's count, then the total count of its continuations and how many of them have a count of 1, 2 and 3+.
_COUNT_COLUMNS = ("count", "total", "once", "twice", "more")


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    num_ngrams = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(num_ngrams[1:]):
        return FALLBACK_DISCOUNTS
    ratio = num_ngrams[1] / (num_ngrams[1] + 2 * num_ngrams[2])
    estimates = tuple(
        count - (count + 1) * ratio * num_ngrams[count + 1] / num_ngrams[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _key_columns(order: int) -> list[str]:
    return [
        f"{kind}_{size}"
        for size in range(1, order + 1)
        for kind in ("ngram", "context")
    ]


def _count_block_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, words in iter_word_blocks(batches, spaced_words):
        ngrams = Ngrams(words, order)
        _, first_indices, counts = np.unique(
            ngrams.keys[order], return_index=True, return_counts=True
        )
        key_arrays = [
            keys[first_indices]
            for size in ngrams.keys
            for keys in (ngrams.keys[size], ngrams.contexts(size))
        ]
        yield pa.record_batch([*key_arrays, counts], [*_key_columns(order), "count"])


def _compute_adjusted_counts(
    training_df: DataFrame, order: int
) -> dict[int, DataFrame]:
    """Return one DataFrame per n-gram size with each n-gram's adjusted ``count``, its keys and its suffixes' keys."""
    schema = ", ".join(f"{name} bigint" for name in [*_key_columns(order), "count"])
    higher_order_df = training_df.mapInArrow(
        partial(_count_block_ngrams, order), schema
    )
    counts_by_size = {}
    for size in range(order, 0, -1):
        count = F.sum("count") if size == order else F.count("*")
        higher_order_df = counts_by_size[size] = store(
            higher_order_df.groupBy(*_key_columns(size)).agg(count.alias("count"))
        )
    return counts_by_size


def _pack_shard(rows: pa.Table) -> pa.Table:
    rows, offsets = rows.sort_by("ngram"), np.array([0, rows.num_rows])
    counts = np.column_stack([to_numpy(rows[name]) for name in _COUNT_COLUMNS])
    packed = {
        "keys": to_list_array(to_numpy(rows["ngram"]), offsets),
        "counts": encode_varints(counts.ravel(), offsets * len(_COUNT_COLUMNS)),
    }
    return pa.table({"shard": rows["shard"][:1], **packed})


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serve a stream of lookup requests. Each shard's packed row, which has a null ``block``, must come first."""
    shard_keys = np.zeros(1, np.int64)
    counts = np.zeros((1, len(_COUNT_COLUMNS)), np.int64)
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        keys = to_numpy(row["keys"].flatten())
        if row["block"].null_count:
            shard_keys = keys.copy()
            counts = decode_varints(row["counts"]).reshape(-1, len(_COUNT_COLUMNS))
            continue
        indices = np.minimum(shard_keys.searchsorted(keys), len(shard_keys) - 1)
        matched_counts = (
            counts[indices] * (shard_keys[indices] == keys)[:, None]
        ).ravel()
        yield row.select(["block", "shard"]).append_column(
            "counts", encode_varints(matched_counts, np.array([0, len(matched_counts)]))
        )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each position, the sum of ``values`` over all positions with the same key."""
    group_ids = np.unique(keys, return_inverse=True)[1]
    return np.bincount(group_ids, values)[group_ids]


@dataclass(frozen=True)
class _BlockScorer:
    """Builds a block's count lookup requests and computes probabilities from the responses."""

    discounts: np.ndarray
    known: BloomFilter
    shards: int

    def _distinct(
        self, ngrams: Ngrams
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the sorted distinct lookup keys, and indices into them for the start contexts and each size's n-grams.

        N-grams rejected by the Bloom filter get index -1.
        """
        start_keys = np.array([start_context_key(size - 1) for size in ngrams.keys])
        candidate_positions = [
            self.known.passing(keys) for keys in ngrams.keys.values()
        ]
        lookup_keys = [
            start_keys,
            *(
                keys[positions]
                for keys, positions in zip(ngrams.keys.values(), candidate_positions)
            ),
        ]
        keys, inverse = factorize_keys(np.concatenate(lookup_keys))
        start_indices, *candidate_indices = np.split(
            inverse, np.cumsum([len(part) for part in lookup_keys[:-1]])
        )
        ngram_indices = np.full(
            (len(candidate_positions), len(ngrams.keys[1])), -1, np.int32
        )
        for index_by_token, positions, indices in zip(
            ngram_indices, candidate_positions, candidate_indices
        ):
            index_by_token[positions] = indices
        return keys, start_indices, list(ngram_indices)

    def request(self, _: pa.RecordBatch, words: EncodedWords) -> dict:
        """Build the block's lookup requests, one row per shard."""
        keys, *_ = self._distinct(Ngrams(words, len(self.discounts)))
        shard_ids, offsets = find_shard_offsets(assign_shards(keys, self.shards))
        return {"shard": shard_ids, "keys": to_list_array(keys, offsets)}

    def score(
        self, rows: pa.RecordBatch, words: EncodedWords, responses: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the block's rows with a ``log10_probability`` column appended.

        Orders are processed from highest to lowest, because a training text's contribution to a lower-order count is
        the number of longer n-grams that occur in no other text. ``backoff_weight`` is the weight left for lower orders.
        """
        ngrams = Ngrams(words, len(self.discounts))
        _, start_indices, ngram_indices = self._distinct(ngrams)
        count_table = np.vstack(
            [
                decode_varints(responses["counts"]).reshape(-1, len(_COUNT_COLUMNS)),
                np.zeros(len(_COUNT_COLUMNS), np.int64),
            ]
        )
        train_idx = np.flatnonzero(ngrams.per_token(to_numpy(rows["trained"])))
        text_ids = ngrams.per_token(np.arange(rows.num_rows))[train_idx]
        probability = 0.0
        backoff_weight = 1.0
        held_out = np.ones(len(train_idx))
        for size in reversed(ngrams.keys):
            discount = self.discounts[size - 1]
            context_indices = (
                ngrams.previous(ngram_indices[size - 2], start_indices[size - 1])
                if size > 1
                else 0 * ngram_indices[0] + start_indices[0]
            )
            count = count_table[ngram_indices[size - 1], 0]
            total = count_table[context_indices, 1]
            discounted_mass = (count_table[:, 2:] @ discount[1:])[context_indices]

            ngram_keys, context_keys = (
                keys[train_idx] * KEY_MULTIPLIER + text_ids
                for keys in (ngrams.keys[size], ngrams.contexts(size))
            )
            remaining = count[train_idx] - _sum_by_key(ngram_keys, held_out).astype(
                np.int64
            )
            is_first = np.zeros(len(train_idx))
            is_first[np.unique(ngram_keys, return_index=True)[1]] = 1
            total[train_idx] -= _sum_by_key(context_keys, held_out).astype(np.int64)
            discounted_mass[train_idx] -= _sum_by_key(
                context_keys,
                is_first
                * (
                    discount[count[train_idx].clip(max=3)]
                    - discount[remaining.clip(max=3)]
                ),
            )
            count[train_idx], held_out = remaining, is_first * (remaining == 0)

            probability = probability + backoff_weight * (
                count - discount[count.clip(max=3)]
            ) / total.clip(min=1)
            backoff_weight = backoff_weight * np.where(
                total > 0, discounted_mass / total.clip(min=1), 1.0
            )
        vocab_size = count_table[start_indices[0], 2:].sum() - np.bincount(
            text_ids, held_out, rows.num_rows
        )
        scores = ngrams.per_text(
            np.log10(probability + backoff_weight / ngrams.per_token(vocab_size + 1))
        )
        yield rows.append_column("log10_probability", pa.array(scores))


def _split_into_waves(blocks: DataFrame) -> list[DataFrame]:
    """Split blocks into contiguous ranges, which map to separate files, of roughly one block per core or more."""
    num_waves = (
        min(NUM_WAVES, math.ceil(blocks.count() / parallelism(blocks.sparkSession)))
        or 1
    )
    upper_bounds = blocks.agg(
        percentile_approx(
            "block", [(wave + 1) / num_waves for wave in range(num_waves)]
        )
    ).first()[0] or [0]
    return [
        blocks.filter(col("block").between(low + 1, high))
        for low, high in pairwise([-1, *upper_bounds[:-1], 2**63 - 1])
    ]


def _lookup_ngram_counts(
    blocks: DataFrame, shards: DataFrame, scorer: _BlockScorer, tokens_per_task: int
) -> DataFrame:
    """Join the blocks' requests to the packed shards. Each task loads one shard replica and streams its requests."""
    num_tokens = (
        blocks.selectExpr("inline(rows)")
        .selectExpr("coalesce(sum(n_words + 1), 0)")
        .first()[0]
    )
    num_replicas = math.ceil(max(num_tokens / tokens_per_task / scorer.shards, 1))
    requests = build_block_requests(
        blocks, scorer.request, "shard bigint, keys array<bigint>"
    )
    salted_requests = requests.withColumn(
        "copy", expr(f"pmod(hash(block), {num_replicas})")
    )
    combined = union_all(
        [
            shards.withColumn(
                "copy", expr(f"explode(sequence(0, {num_replicas - 1}))")
            ),
            salted_requests,
        ]
    )
    partitioned = combined.repartitionById(
        scorer.shards * num_replicas, expr(f"int(shard * {num_replicas} + copy)")
    )
    schema = "block bigint, shard bigint, counts binary"
    return store(
        partitioned.sortWithinPartitions("shard", "block").mapInArrow(
            _serve_lookup_requests, schema
        )
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: ``counts`` keyed by ``ngram``, ``discounts`` by size and count, and training text hashes."""

    counts: DataFrame
    discounts: np.ndarray
    training_texts: DataFrame

    @classmethod
    def train(cls, documents: DataFrame, order: int = 3) -> KneserNeyModel:
        """Train a model by counting every n-gram in the deduplicated texts of ``documents``, without pruning.

        Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per
        text. If the input is empty, every token is out of vocabulary and has probability 1.
        """
        training_df = store(texts(documents).drop("doc_id").distinct())
        counts_by_size = _compute_adjusted_counts(
            repartition_by(training_df, "text_hash"), order
        )
        ngrams = union_all(
            df.selectExpr(
                f"{size} AS size",
                f"ngram_{size} AS ngram",
                f"context_{size} AS context",
                "count",
            )
            for size, df in counts_by_size.items()
        )
        count_of_counts = (
            ngrams.filter("count <= 4")
            .groupBy("size", "count")
            .agg(F.count("*"))
            .collect()
        )
        discount_table = [
            (
                0,
                *discounts(
                    {
                        count: n
                        for ngram_size, count, n in count_of_counts
                        if ngram_size == size
                    }
                ),
            )
            for size in sorted(counts_by_size)
        ]

        context_exprs = "context, 0L, count, bigint(count = 1), bigint(count = 2), bigint(count > 2)"
        stacked = ngrams.selectExpr(
            f"stack(2, ngram, count, 0L, 0L, 0L, 0L, {context_exprs})"
        ).toDF("ngram", *_COUNT_COLUMNS)
        counts = store(
            stacked.groupBy("ngram").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        model = cls(
            counts, np.array(discount_table), store(training_df.select("text_hash"))
        )
        release(training_df, *counts_by_size.values())
        return model

    def release(self) -> None:
        """Release the model's stored tables."""
        release(self.counts, self.training_texts)

    def _packed(self, num_shards: int) -> DataFrame:
        """Pack each shard into one row of sorted ``keys`` and ``counts``. Sharding must match ``assign_shards``."""
        shard_id = expr(
            f"shiftright((shiftright(ngram, 32) + {1 << 31}) * {num_shards}, 32)"
        )
        by_shard = repartition_by(
            self.counts.withColumn("shard", shard_id), "shard"
        ).groupBy("shard")
        return store(
            by_shard.applyInArrow(
                _pack_shard, "shard bigint, keys array<bigint>, counts binary"
            )
        )

    def score(
        self,
        documents: DataFrame,
        *passthrough_cols: Column,
        block_bytes: int = BLOCK_BYTES,
        shard_ngrams: int = NGRAMS_PER_SHARD,
        tokens_per_task: int = TOKENS_PER_TASK,
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``passthrough_cols``, ``n_tokens``, ``log10_probability`` and ``perplexity``.

        Training texts and their duplicates are scored leave-one-out, though the discounts still come from the full
        training set. A null or empty text is a single end token. The size parameters do not affect the results.
        """
        texts_df = texts(documents, *passthrough_cols)
        flagged_df = lookup_join(
            texts_df, self.training_texts.withColumn("trained", lit(True)), "text_hash"
        )
        blocks = store_blocks(
            flagged_df.fillna(False, ["trained"]), spaced_words, block_bytes
        )
        num_shards = max(math.ceil(self.counts.count() / shard_ngrams), 1)
        scorer = _BlockScorer(
            self.discounts, BloomFilter(self.counts, "ngram"), num_shards
        )
        packed_shards = self._packed(num_shards)
        wave_scores = []

        passthrough_schema = texts_df.drop("text").schema
        schema = f"{passthrough_schema.toNullable().toDDL()}, trained boolean, n_words bigint, log10_probability double"
        metric_exprs = (
            "n_words + 1 AS n_tokens",
            "log10_probability",
            "pow(10, -log10_probability / n_tokens) perplexity",
        )
        for wave in _split_into_waves(blocks):
            responses = _lookup_ngram_counts(
                wave, packed_shards, scorer, tokens_per_task
            )
            wave_scores.append(
                store(
                    join_block_responses(
                        wave, responses, scorer.score, schema
                    ).selectExpr(*passthrough_schema.names, *metric_exprs)
                )
            )
            release(responses)
        release(blocks, packed_shards)
        scorer.known.release()
        return union_all(wave_scores)
