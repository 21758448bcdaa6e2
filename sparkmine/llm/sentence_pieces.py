"""SentencePiece encoding using a lookup table of distinct chunks, and the matching decoding.

SentencePiece replaces whitespace with a boundary marker and then segments the text. If no piece has
a marker after a non-marker character, no piece can cross a word boundary, so each chunk (a word with
its leading markers) has the same token ids in any context. Each distinct chunk in the corpus is
therefore tokenized once, in its assigned shard, and its ids are joined back to every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from sparkmine.llm.batches import (
    split_rows_by_size,
    to_binary_array,
    decode_varints,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    encode_varints,
)
from sparkmine.llm.blocks import (
    build_block_requests,
    join_block_responses,
    assign_shards,
    find_shard_offsets,
    store_blocks,
)
from sparkmine.llm.documents import texts
from sparkmine.llm.words import EncodedWords, encode_chunks, space_led_chunks
from sparkmine.runtime import parallelism

WORD_BOUNDARY_MARKER = "▁"
MAX_MODEL_BYTES = 64 << 20
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 4 << 20
_IDS_PER_DECODED_BATCH = 1 << 20
# Serialized protobuf that overrides a model's normalizer_spec when appended to it: no character
# map, add_dummy_prefix = false, remove_extra_whitespaces = false. Chunks are already normalized.
_DISABLE_NORMALIZER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def _read_model(model_file: str) -> bytes:
    """Read a model file after checking that it is small enough to broadcast."""
    if Path(model_file).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large for a SentencePiece model")
    return Path(model_file).read_bytes()


def _validate_no_cross_word_pieces(processor: SentencePieceProcessor) -> None:
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"the piece {piece!r} crosses a word boundary, so words cannot be encoded on their own"
            )


def _normalize_and_split(normalizer: Broadcast, whole: pa.Array) -> pa.ListArray:
    """Normalize texts and split them before each run of markers. Markers are stored as spaces to save bytes."""
    normalized = [
        normalizer.value.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
        for text in whole.to_pylist()
    ]
    return space_led_chunks(pa.array(normalized, pa.string()))


def _request_order(words: EncodedWords, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a block's vocabulary entries in request order, and their shard ids."""
    shard_ids = assign_shards(words.vocabulary_keys(), shards)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_id_requests(shards: int, _: pa.RecordBatch, words: EncodedWords) -> dict:
    order, shard_ids = _request_order(words, shards)
    shard_ids, shard_offsets = find_shard_offsets(shard_ids)
    data, offsets = flatten_strings(words.vocabulary.take(order))
    return {
        "shard": shard_ids,
        "chunks": to_binary_array(data, offsets[shard_offsets]),
        "sizes": encode_varints(np.diff(offsets), shard_offsets),
    }


def _segment_shard(segmenter: SentencePieceProcessor, requests: pa.Table) -> pa.Table:
    """Tokenize the distinct chunks of one shard and return the token ids for each block's request."""
    data, request_offsets = flatten_strings(requests["chunks"])
    chunk_offsets = lengths_to_offsets(decode_varints(requests["sizes"]))
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    token_ids = encode_chunks(
        chunks.dictionary, partial(segmenter.encode, num_threads=1)
    ).take(chunks.indices)
    request_bounds = np.searchsorted(chunk_offsets, request_offsets)
    token_offsets = token_ids.offsets.to_numpy()
    response_columns = {
        "ids": encode_varints(
            token_ids.values.to_numpy(), token_offsets[request_bounds]
        ),
        "counts": encode_varints(np.diff(token_offsets), request_bounds),
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **response_columns}
    )


def _with_decoded_text(
    processor: SentencePieceProcessor, rows: pa.RecordBatch
) -> pa.RecordBatch:
    non_null_ids = (
        ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
        for ids in rows["token_ids"]
    )
    return rows.append_column(
        "text", pa.array(map(processor.decode, non_null_ids), pa.string())
    )


def _assemble_token_ids(
    shards: int,
    decoder: Broadcast | None,
    rows: pa.RecordBatch,
    words: EncodedWords,
    replies: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    chunk_token_ids = to_list_array(
        decode_varints(replies["ids"]).astype(np.int32),
        lengths_to_offsets(decode_varints(replies["counts"])),
    )
    for row_slice, token_ids in words.substituted(
        chunk_token_ids.take(np.argsort(_request_order(words, shards)[0]))
    ):
        encoded_batch = pa.record_batch(
            {"doc_id": rows["doc_id"][row_slice], "token_ids": token_ids}
        )
        yield (
            encoded_batch
            if decoder is None
            else _with_decoded_text(decoder.value, encoded_batch)
        )


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for each row, matching SentencePiece's ``encode`` without BOS or EOS ids.

    ``decode`` adds the same ``text`` column as ``decode_pieces``, without sending the ids to a second Python process.
    ``model_file`` is read on the driver. Models with pieces that cross word boundaries are rejected.
    Null and empty texts produce no tokens; duplicate rows and rows with a null ``doc_id`` are encoded as usual.
    Each task processes one block of ``block_bytes`` of text, or one shard of ``shard_bytes`` of chunks, at a time.
    """
    spark = documents.sparkSession
    model_proto = _read_model(model_file)
    processor = SentencePieceProcessor(model_proto=model_proto)
    _validate_no_cross_word_pieces(processor)
    processor_bc = spark.sparkContext.broadcast(processor)
    segmenter_bc = spark.sparkContext.broadcast(
        SentencePieceProcessor(model_proto=model_proto + _DISABLE_NORMALIZER_PROTO)
    )

    blocks_df = store_blocks(
        texts(documents).drop("text_hash"),
        partial(_normalize_and_split, processor_bc),
        block_bytes,
    )
    requested_bytes = blocks_df.agg(F.sum("vocabulary_bytes")).first()[0] or 0
    num_shards = max(parallelism(spark), math.ceil(requested_bytes / shard_bytes))
    requests_df = build_block_requests(
        blocks_df,
        partial(_build_id_requests, num_shards),
        "shard bigint, chunks binary, sizes binary",
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        lambda shard: _segment_shard(segmenter_bc.value, shard),
        "block bigint, shard bigint, ids binary, counts binary",
    )
    schema = "doc_id bigint, token_ids array<int>" + (", text string" if decode else "")
    return join_block_responses(
        blocks_df,
        responses_df,
        partial(_assemble_token_ids, num_shards, processor_bc if decode else None),
        schema,
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` with SentencePiece into a ``text`` column, replacing any existing one.

    Null ids are skipped, and a null list decodes to an empty string. An out-of-range id raises an error.
    """
    decoder_bc = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceProcessor(model_proto=_read_model(model_file))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_rows_by_size(
                batch["token_ids"].offsets.to_numpy(), _IDS_PER_DECODED_BATCH
            ):
                yield _with_decoded_text(
                    decoder_bc.value, batch.slice(start, stop - start)
                )

    tokens_df = encoded_df.drop("text")
    return tokens_df.mapInArrow(
        decode_batches, tokens_df.withColumn("text", lit(None).cast("string")).schema
    )
