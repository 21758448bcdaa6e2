"""Training data cached as NumPy blocks, with a map-reduce pass that sums a function over them.

An iterative fit runs a series of such passes. Each is one Spark job shared by all the fits of
a cross-validation. Blocks are a deterministic function of their input, so Spark can recompute
them after an executor is lost. Neither the sharding nor the summation order depends on the
number of cores, so a fit gives the same result on every cluster.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from sparkmine.functions.arrays import to_numpy
from sparkmine.runtime import materialize, release

SHARD_BYTES = 64 << 20
MIN_SHARDS = 4
MAX_BROADCAST_BYTES = 512 << 20
REDUCE_FAN_IN = 32
# Small shards are grouped into tasks: one task per _TASK_BYTES, but no fewer than _MIN_TASKS.
_TASK_BYTES, _MIN_TASKS = 1 << 20, 4


@dataclass(frozen=True)
class Block:
    """The columns of shard ``index`` of a dataset, as NumPy arrays."""

    dataset: int
    index: int
    columns: Mapping[str, np.ndarray]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]


PartialSums = dict[Hashable, np.ndarray]
Kernel = Callable[[Block, Any], PartialSums]


def _serialize_to_batch(value: object) -> pa.RecordBatch:
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    buffers = [
        None,
        pa.array([0, len(payload)], pa.int32()).buffers()[1],
        pa.py_buffer(payload),
    ]
    return pa.record_batch({"payload": pa.Array.from_buffers(pa.binary(), 1, buffers)})


def _deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["payload"]
    )


def _to_numpy_columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: to_numpy(table[name]) for name in table.column_names}


def _merge_partial_sums(partials: Iterable[PartialSums]) -> PartialSums:
    total: PartialSums = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total


def compute_shard_id(dataset_col: str, shard_counts: Mapping[Hashable, int]) -> Column:
    """Compute a row's shard ID from its hash column ``key``, numbering shards consecutively across datasets."""
    shard_id = when(lit(False), 0)
    for name, offset in zip(shard_counts, accumulate(shard_counts.values(), initial=0)):
        shard_id = shard_id.when(
            col(dataset_col) == name,
            expr(f"int({offset} + pmod(key, {shard_counts[name]}))"),
        )
    return shard_id


def _concat_sorted_by_key(chunks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Concatenate a shard's chunks, sorted by ``key``. Empties them to hold at most two copies of a column."""
    order = np.argsort(
        np.concatenate([chunk["key"] for chunk in chunks]), kind="stable"
    )
    return {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])[order]
        for name in list(chunks[0])
    }


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows into one serialized block per shard."""
    shard_key_cols = ["held_out", "shard", "dataset", "index"]
    chunks_by_shard = defaultdict(list)
    for batch in batches:
        shard_keys = 2 * to_numpy(batch["shard"]) + to_numpy(batch["held_out"])
        for shard_key in np.unique(shard_keys):
            shard_rows = batch.filter(shard_keys == shard_key)
            chunks_by_shard[
                tuple(shard_rows[name][0].as_py() for name in shard_key_cols)
            ].append(_to_numpy_columns(shard_rows.drop_columns(shard_key_cols)))
    for shard_key in sorted(chunks_by_shard):
        yield _serialize_to_batch(
            (*shard_key[2:], _concat_sorted_by_key(chunks_by_shard.pop(shard_key)))
        )


class ShardedDataset:
    """A cached DataFrame of blocks. Use it as a context manager so that the cache is released."""

    def __init__(self, blocks_df: DataFrame, num_partitions: int):
        self._blocks = blocks_df
        self._partitions = num_partitions
        self._tables: list[DataFrame] = []

    def __enter__(self) -> ShardedDataset:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        release(*self._tables)

    @classmethod
    def in_place(cls, df: DataFrame) -> ShardedDataset:
        """Pack rows within their existing partitions, without a shuffle. Use for sums independent of partitioning."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_to_batch((0, 0, _to_numpy_columns(batch)))
                for batch in batches
                if batch.num_rows
            )

        blocks_df = df.mapInArrow(pack_batches, "payload binary").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        return cls(blocks_df, blocks_df.rdd.getNumPartitions())

    @classmethod
    def dealt(
        cls,
        df: DataFrame,
        row_bytes: int,
        held_out_part: int | None = 1,
        min_shards: int = MIN_SHARDS,
        shard_bytes: int = SHARD_BYTES,
    ) -> ShardedDataset:
        """Hash-partition the rows of each ``dataset`` into random shards by their 64-bit hash column ``key``.

        A dataset's training rows form ``min_shards`` shards, or more if needed to keep each near ``shard_bytes``.
        Rows whose ``part`` equals ``held_out_part`` are sharded separately, so they cannot affect the training shards.
        """
        df = df.withColumn("held_out", col("part").eqNullSafe(held_out_part))
        sizes = sorted(
            df.groupBy("held_out", "dataset").agg(count("*") * row_bytes).collect()
        )
        assignment_cols, num_partitions = {
            name: when(lit(False), 0) for name in ("shard", "index", "task")
        }, 1
        for is_held_out in (False, True):
            dataset_bytes = {
                dataset: size
                for held_out, dataset, size in sizes
                if held_out == is_held_out
            }
            shard_counts = {
                dataset: max(min_shards, math.ceil(size / shard_bytes))
                for dataset, size in dataset_bytes.items()
            }
            shard_id = compute_shard_id("dataset", shard_counts)
            num_shards = max(sum(shard_counts.values()), 1)
            num_tasks = min(
                num_shards,
                max(
                    _MIN_TASKS,
                    math.ceil(
                        sum(dataset_bytes.values()) / min(_TASK_BYTES, shard_bytes)
                    ),
                ),
            )
            shard_index = coalesce(
                *(
                    compute_shard_id("dataset", {name: shard_counts[name]})
                    for name in shard_counts
                ),
                lit(0),
            )
            split_cols = {
                "shard": shard_id,
                "index": shard_index,
                "task": (shard_id.cast("bigint") * num_tasks / num_shards).cast("int"),
            }
            assignment_cols = {
                name: assignment_cols[name].when(
                    col("held_out") == is_held_out, split_cols[name]
                )
                for name in assignment_cols
            }
            num_partitions = max(num_partitions, num_tasks)
        partitioned_df = (
            df.withColumns(assignment_cols)
            .repartitionById(num_partitions, "task")
            .drop("task")
        )
        return cls(
            partitioned_df.mapInArrow(_pack_shards, "payload binary").persist(
                StorageLevel.MEMORY_AND_DISK
            ),
            num_partitions,
        )

    def update(self, transform: Callable[[Block], Mapping[str, np.ndarray]]) -> None:
        """Add or replace the columns that ``transform`` returns for each block, and materialize the new blocks."""

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dataset, index, columns in _deserialize_payloads(batches):
                yield _serialize_to_batch(
                    (
                        dataset,
                        index,
                        {**columns, **transform(Block(dataset, index, columns))},
                    )
                )

        position_cols = {
            "task": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        updated_df = materialize(
            self._blocks.mapInArrow(transform_blocks, "payload binary").withColumns(
                position_cols
            )
        )
        self.__exit__()
        repartitioned_df = (
            updated_df.repartitionById(self._partitions, "task")
            .sortWithinPartitions("place")
            .select("payload")
        )
        self._blocks, self._tables = repartitioned_df.persist(
            StorageLevel.MEMORY_AND_DISK
        ), [updated_df]

    def total(self, kernel: Kernel, parameters: object = None) -> PartialSums:
        """Run ``kernel(block, parameters)`` on every block and sum the results by key.

        ``parameters`` must be plain data and is broadcast after a size check. Partial sums are
        combined by tree reduction, so at most ``REDUCE_FAN_IN`` of them are collected to the driver.
        """
        serialized_params = pickle.dumps(parameters, pickle.HIGHEST_PROTOCOL)
        if len(serialized_params) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"model state of {len(serialized_params)} bytes exceeds the limit of {MAX_BROADCAST_BYTES}"
            )
        broadcast_params = self._blocks.sparkSession.sparkContext.broadcast(
            serialized_params
        )

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            params = pickle.loads(broadcast_params.value)
            yield _serialize_to_batch(
                _merge_partial_sums(
                    kernel(Block(*fields), params)
                    for fields in _deserialize_payloads(batches)
                )
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_to_batch(
                _merge_partial_sums(_deserialize_payloads(batches))
            )

        sums_df = self._blocks.mapInArrow(sum_blocks, "payload binary")
        num_partitions = self._partitions
        while num_partitions > REDUCE_FAN_IN:
            num_partitions = math.ceil(num_partitions / REDUCE_FAN_IN)
            tagged_df = sums_df.withColumn("source", spark_partition_id())
            repartitioned_df = tagged_df.repartitionById(
                num_partitions, expr(f"int(source div {REDUCE_FAN_IN})")
            )
            sums_df = repartitioned_df.sortWithinPartitions("source").mapInArrow(
                merge_partials, "payload binary"
            )
        try:
            return _merge_partial_sums(
                _deserialize_payloads(sums_df.toArrow().to_batches())
            )
        finally:
            broadcast_params.destroy()
