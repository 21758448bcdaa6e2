"""Store a corpus as one stream of token ids, bit-packed into seekable shard files for a training data loader.

Each shard consists of ``NAME.tokens`` (see ``bit_packing``) and a ``NAME.parquet`` index with the ``doc_id`` and
``n_tokens`` of its documents. ``manifest.json`` lists the shards in order with their start offsets. It is written
last and references only the output of successful tasks, so files left by failed attempts are never read.
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from sparkmine.llm.batches import split_rows_by_size, to_list_array, lengths_to_offsets
from sparkmine.llm.bit_packing import (
    IDS_PER_BLOCK,
    PackedIdReader,
    required_bit_width,
    write_packed,
)
from sparkmine.llm.documents import texts
from sparkmine.llm.words import (
    Splitter,
    encode_chunks,
    space_led_chunks,
    iter_word_blocks,
)
from sparkmine.runtime import create_local_df
from sparkmine.sources.filesystem import resolve_arrow_path, qualify_path

MANIFEST_FILE = "manifest.json"
MAX_TOKENIZER_BYTES = 64 << 20
_BLOCK_BYTES = 32 << 20
_CACHE_BYTES = 48 << 20
_IDS_PER_BATCH = 1 << 20
_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_PUNCTUATION = ".,;:!?)"


def _no_op_splitter(whole: pa.Array) -> pa.ListArray:
    return to_list_array(whole.cast(pa.binary()), np.arange(len(whole) + 1))


def _select_splitter(tokenizer: Tokenizer) -> Splitter:
    """Return the finest-grained splitter known not to change the token ids.

    The byte-level pre-tokenizer always splits at whitespace that follows a non-whitespace character, and at
    punctuation that follows a letter. Splitting there lets the tokenizer encode each distinct chunk only
    once. Other tokenizers, and those with added tokens that a split could affect, receive unsplit texts.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_split_sensitive_tokens = any(
        token.rstrip
        or token.single_word
        or set(token.content) & set(_WHITE_SPACE + _PUNCTUATION)
        for token in added_tokens
    )
    if (
        is_byte_level
        and tokenizer.normalizer is None
        and not has_split_sensitive_tokens
    ):
        return partial(space_led_chunks, blanks=_WHITE_SPACE, marks=_PUNCTUATION)
    return _no_op_splitter


def _make_encoder(tokenizer: Tokenizer) -> SimpleNamespace:
    """Pair a tokenizer with a cache of token ids by chunk. Once broadcast, each worker process fills its own copy."""
    return SimpleNamespace(
        tokenizer=tokenizer,
        cache=(pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))),
    )


def _encode_chunks_cached(encoder: SimpleNamespace, chunks: pa.Array) -> pa.ListArray:
    """Return the token ids of the given distinct chunks, tokenizing only the cache misses."""

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in encoder.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    cached_chunks, cached_ids = encoder.cache
    indices = (
        pc.index_in(chunks, cached_chunks)
        .fill_null(-1)
        .to_numpy(writable=True, zero_copy_only=False)
    )
    misses = chunks.filter(indices < 0)
    indices[indices < 0] = len(cached_chunks) + np.arange(len(misses))
    cached_chunks = pa.concat_arrays([cached_chunks, misses])
    cached_ids = pa.concat_arrays([cached_ids, encode_chunks(misses, encode)])
    token_ids = cached_ids.take(indices)
    encoder.cache = (
        (cached_chunks, cached_ids)
        if cached_chunks.nbytes + cached_ids.nbytes <= _CACHE_BYTES
        else (chunks, token_ids)
    )
    return token_ids


def _encode_documents(
    encoder: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield batches of document ids and their token ids, in input order."""
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for rows, words in iter_word_blocks(
        batches, _select_splitter(encoder.tokenizer), _BLOCK_BYTES
    ):
        for row_slice, token_ids in words.substituted(
            _encode_chunks_cached(encoder, words.vocabulary)
        ):
            yield rows["doc_id"][row_slice], token_ids


def _write_shard(
    path: str,
    encoder: Broadcast,
    end_id: int,
    bits: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard, under a name unique to this task attempt. Empty partitions are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    (fs, root), shard_name, index_batches = (
        resolve_arrow_path(path),
        f"shard-{uuid.uuid4().hex}",
        [],
    )

    def iter_token_arrays() -> Iterator[np.ndarray]:
        for doc_ids, token_ids in _encode_documents(
            encoder.value, chain([first_batch], batches)
        ):
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            index_batches.append(
                pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1})
            )
            yield np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)

    with fs.open_output_stream(f"{root}/{shard_name}.tokens") as stream:
        num_tokens = write_packed(stream, iter_token_arrays(), bits, block_ids)
    pq.write_table(
        pa.Table.from_batches(index_batches),
        f"{root}/{shard_name}.parquet",
        filesystem=fs,
    )
    yield pa.record_batch({"name": [shard_name], "ids": [num_tokens]})


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids to the directory ``path`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file on the driver. Special tokens, padding and truncation
    are disabled. A null or empty text produces only ``end_id``. Null ids sort last, and ties on ``doc_id`` are
    broken by text hash. Raises ``FileExistsError`` if the directory already contains a manifest.
    """
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large for a tokenizer")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bits = required_bit_width(max(end_id, *tokenizer.get_vocab().values()) + 1)
    path = qualify_path(documents.sparkSession, path)
    fs, root = resolve_arrow_path(path)
    if fs.get_file_info(f"{root}/{MANIFEST_FILE}").is_file:
        raise FileExistsError(f"{path} already holds token files")
    fs.create_dir(root)

    # The "origin" key acts as a salt: it spreads a heavily duplicated row across shards without changing the stream.
    text_df = texts(documents, spark_partition_id().alias("origin"))
    sort_keys = (asc_nulls_last("doc_id"), "text_hash")
    sorted_df = (
        text_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _make_encoder(tokenizer)
    )
    write_partition = partial(
        _write_shard, path, broadcast_encoder, end_id, bits, block_ids
    )
    shards_df = sorted_df.mapInArrow(write_partition, "name string, ids bigint").select(
        spark_partition_id(), "name", "ids"
    )
    shards = sorted(shards_df.collect())
    starts = list(accumulate((shard.ids for shard in shards), initial=0))
    manifest = {
        "bits": bits,
        "end_id": end_id,
        "shards": [shard.name for shard in shards],
        "starts": starts,
    }
    with fs.open_output_stream(f"{root}/{MANIFEST_FILE}") as stream:
        stream.write(json.dumps(manifest).encode())


def _read_shards(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(path)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with pq.ParquetFile(f"{root}/{shard['name']}.parquet", filesystem=fs) as file:
            index = file.read(use_threads=False)
        doc_ids = index["doc_id"].combine_chunks()
        offsets = lengths_to_offsets(index["n_tokens"].to_numpy())
        with fs.open_input_file(f"{root}/{shard['name']}.tokens") as file:
            reader = PackedIdReader(file)
            for start_row, stop_row in split_rows_by_size(offsets, _IDS_PER_BATCH):
                batch_offsets = offsets[start_row : stop_row + 1]
                token_ids = to_list_array(
                    reader.read(int(batch_offsets[0]), int(batch_offsets[-1])).view(
                        np.int32
                    ),
                    batch_offsets - batch_offsets[0],
                )
                starts = shard["start"] + batch_offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start_row:stop_row],
                        "start": starts,
                        "token_ids": token_ids,
                    }
                )


class TokenFiles:
    """Reader for the token stream produced by a completed ``write_token_files`` call."""

    def __init__(self, path: str):
        fs, root = resolve_arrow_path(path)
        with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as stream:
            manifest = json.loads(stream.read())
        self.path = path
        self.bits = manifest["bits"]
        self.end_id = manifest["end_id"]
        self._shards = manifest["shards"]
        self._starts = manifest["starts"]

    def __len__(self) -> int:
        return self._starts[-1]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, so a data loader can sample training windows without Spark."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        (fs, root), parts = resolve_arrow_path(self.path), [np.empty(0, np.uint32)]
        while start < stop:
            shard_index = bisect_right(self._starts, start) - 1
            shard_start = self._starts[shard_index]
            end = min(stop, self._starts[shard_index + 1])
            with fs.open_input_file(
                f"{root}/{self._shards[shard_index]}.tokens"
            ) as file:
                parts.append(
                    PackedIdReader(file).read(start - shard_start, end - shard_start)
                )
            start = end
        return np.concatenate(parts)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id``, its ``start`` offset in the stream and ``token_ids`` including ``end_id``; one task per shard."""
        shards_df = create_local_df(
            spark, zip(self._shards, self._starts), "name string, start bigint"
        )
        partitioned_df = shards_df.repartitionByRange(
            max(len(self._shards), 1), "start"
        )
        return partitioned_df.mapInArrow(
            partial(_read_shards, self.path),
            "doc_id bigint, start bigint, token_ids array<int>",
        )
