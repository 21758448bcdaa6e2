"""Store a corpus as blocks of dictionary-encoded words, for joins that look up a value for every word.

Shuffling one row per word would move several times the corpus size and cause skew on frequent words.
Instead, each block sends its distinct keys once, in one request row per shard of the key space.
Each shard responds in request order, and only the responses are shuffled back: the blocks are
bucketed, so the join does not move them. A shard therefore sees even a hot key only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, monotonically_increasing_id, struct

from sparkmine.llm.batches import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
)
from sparkmine.llm.words import Splitter, EncodedWords, iter_word_blocks
from sparkmine.runtime import materialize_bucketed, repartition_by

_BLOCK_SCHEMA = (
    "codes binary, vocabulary binary, word_sizes binary, vocabulary_bytes bigint"
)


def _compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, so that their mostly zero high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(4, -1)
    return byte_planes.T.ravel().view("<i4")


def _recode_by_frequency(words: EncodedWords) -> EncodedWords:
    """Reassign codes by descending frequency, then by word, so that both codes and vocabulary compress well."""
    counts = pa.table({"count": np.bincount(words.codes), "word": words.vocabulary})
    order = pc.sort_indices(
        counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    return EncodedWords(
        words.vocabulary.take(order),
        np.argsort(order).astype(np.int32)[words.codes],
        words.offsets,
    )


def store_blocks(df: DataFrame, splitter: Splitter, block_bytes: int) -> DataFrame:
    """Encode and materialize the ``text`` of ``df`` as one row per ``block`` of up to about ``block_bytes``.

    Each block's ``rows`` column holds the remaining columns of its documents, plus their ``n_words``.
    """
    row_schema = df.drop("text").withColumn("n_words", lit(0).cast("bigint")).schema

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, words in iter_word_blocks(batches, splitter, block_bytes):
            words = _recode_by_frequency(words)
            vocabulary, word_offsets = flatten_strings(words.vocabulary)
            documents = documents.append_column(
                "n_words", pa.array(words.lengths)
            ).to_struct_array()
            yield pa.record_batch(
                {
                    "rows": to_list_array(documents, np.array([0, len(documents)])),
                    "codes": [_compress(words.codes)],
                    "vocabulary": [vocabulary.tobytes()],
                    "word_sizes": [_compress(np.diff(word_offsets))],
                    "vocabulary_bytes": [len(vocabulary)],
                }
            )

    blocks = df.mapInArrow(
        encode_blocks, f"rows array<{row_schema.simpleString()}>, {_BLOCK_SCHEMA}"
    )
    return materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )


def _load_block(
    blocks: pa.RecordBatch, index: int
) -> tuple[pa.RecordBatch, EncodedWords]:
    vocabulary = to_binary_array(
        blocks["vocabulary"][index].as_py(),
        lengths_to_offsets(_decompress(blocks["word_sizes"][index])),
    )
    rows = pa.RecordBatch.from_struct_array(blocks["rows"][index].values)
    return rows, EncodedWords(
        vocabulary,
        _decompress(blocks["codes"][index]),
        lengths_to_offsets(rows["n_words"].to_numpy()),
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width shards, so sorted keys are also sorted by shard."""
    return (((keys >> 32) + (1 << 31)) * num_shards) >> 32


def find_shard_offsets(sorted_shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and the offsets of their runs in ``sorted_shards``."""
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    return sorted_shards[starts], np.append(starts, len(sorted_shards))


def build_block_requests(
    blocks: DataFrame,
    request_fn: Callable[[pa.RecordBatch, EncodedWords], dict],
    schema: str,
) -> DataFrame:
    """Apply ``request_fn(rows, words)`` to each block and append the ``block`` id to the columns it returns."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block_id in enumerate(batch["block"]):
                requests = pa.record_batch(request_fn(*_load_block(batch, index)))
                yield requests.append_column(
                    "block", pa.repeat(block_id, requests.num_rows)
                )

    return blocks.mapInArrow(build_requests, f"{schema}, block bigint")


def join_block_responses(
    blocks: DataFrame,
    responses: DataFrame,
    process_fn: Callable[
        [pa.RecordBatch, EncodedWords, pa.RecordBatch], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Join each block to its responses, sorted by ``shard``, and apply ``process_fn(rows, words, responses)``."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                block_responses = pa.RecordBatch.from_struct_array(
                    batch["replies"].slice(index, 1).flatten()
                )
                yield from process_fn(
                    *_load_block(batch, index), block_responses.sort_by("shard")
                )

    responses_agg = collect_list(struct(*responses.drop("block").columns)).alias(
        "replies"
    )
    joined = blocks.join(
        repartition_by(responses, "block").groupBy("block").agg(responses_agg),
        "block",
        "left",
    )
    return joined.mapInArrow(process_blocks, schema)
