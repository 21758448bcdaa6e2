"""Utilities for size-bounded Arrow batches, ragged arrays, and compact binary encoding of shuffle data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
# The smallest values that need two, three, ... varint bytes (seven payload bits each).
_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_rows_by_size(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges, closing each as soon as its size reaches ``limit`` or the rows run out."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop = min(int(np.searchsorted(offsets, int(offsets[start]) + limit)), num_rows)
        yield start, stop
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in split_rows_by_size(
            lengths_to_offsets(row_sizes), target_bytes
        ):
            yield batch.slice(start, stop - start)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string column and the offsets of its strings."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array over ``data`` without copying it. Inverse of ``flatten_strings``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each start and end. Slices may overlap."""
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as one string of LEB128 varints. Small values take one byte."""
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_LIMITS, values, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``encode_varints`` into a flat array of integers."""
    data, _ = flatten_strings(encoded)
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    sizes = np.diff(last_positions, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[last_positions[pending] - offset_from_end] & 127
        )
    return values
