"""Tests for packing rows into shards within a single task."""

import numpy as np
import pyarrow as pa

from sparkmine.functions.arrays import to_arrow
from sparkmine.learning.shards import _pack_shards, _deserialize_payloads


def test_pack_shards_sorts_by_key_without_buffering_all_rows_in_arrow_memory():
    keys = np.random.default_rng(0).permutation(40_000)
    batch_size = 2000
    num_features = 32

    def generate_batches():
        for batch_keys in np.split(keys, len(keys) // batch_size):
            shard_cols = {
                "held_out": batch_keys % 4 == 3,
                "shard": batch_keys % 2,
                "dataset": 0 * batch_keys,
                "index": batch_keys % 2,
            }
            yield pa.record_batch(
                {
                    **shard_cols,
                    "key": batch_keys,
                    "features": to_arrow(np.outer(batch_keys, np.ones(num_features))),
                }
            )

    baseline_bytes, shards = pa.total_allocated_bytes(), []
    for batch in _pack_shards(generate_batches()):
        shards += _deserialize_payloads([batch])
    for _ in _pack_shards(generate_batches()):
        assert pa.total_allocated_bytes() - baseline_bytes < 8 * num_features * len(
            keys
        )
    assert [index for _, index, _ in shards] == [0, 1, 1]
    for (_, _, columns), (start, step) in zip(shards, [(0, 2), (1, 4), (3, 4)]):
        assert np.array_equal(columns["key"], np.arange(start, len(keys), step))
        assert np.array_equal(
            columns["features"], np.outer(columns["key"], np.ones(num_features))
        )
