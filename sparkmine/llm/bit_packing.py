"""Read and write files of fixed-width, bit-packed integers.

File layout (little-endian): the data blocks, each holding ``block_ids`` ids except possibly the last; an
offset table with the start of every block and the end of the last (64-bit byte offsets); and a footer with
the id count (64 bits), ``block_ids`` and the bit width (32 bits each), and the magic bytes ``TOKPACK1``.
Within a block, id ``i`` starts at bit ``i * bit_width``, counted from the least significant bit of the first byte.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

IDS_PER_BLOCK = 4096
_FOOTER_FORMAT = "<QII8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"TOKPACK1"
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_lanes(
    groups: np.ndarray, bit_width: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield the index, a 64-bit view across all groups, and the bit shift for each lane (id slot in a group)."""
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield lane, groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids of up to 32 bits with no padding between them."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bit_width:
        raise ValueError(f"ids must fit into {bit_width} bits")
    grouped_ids = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(
        -1, _IDS_PER_GROUP
    )
    groups = np.zeros((len(grouped_ids), bit_width + 8), np.uint8)
    for lane, view, shift in _iter_lanes(groups, bit_width):
        view |= grouped_ids[:, lane].astype(np.uint64) << shift
    return groups[:, :bit_width].tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack_ids(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from bit-packed data."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bit_width)).reshape(
        -1, bit_width
    )
    groups = np.zeros((len(packed), bit_width + 8), np.uint8)
    ids = np.empty((len(packed), _IDS_PER_GROUP), np.uint32)
    groups[:, :bit_width] = packed
    for lane, view, shift in _iter_lanes(groups, bit_width):
        ids[:, lane] = (view >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()[:count]


def write_packed(
    stream: BinaryIO,
    chunks: Iterable[np.ndarray],
    bit_width: int,
    block_ids: int = IDS_PER_BLOCK,
) -> int:
    """Write ``chunks`` as one packed file, holding one chunk in memory at a time. Return the number of ids."""
    if block_ids <= 0 or block_ids % _IDS_PER_GROUP:
        raise ValueError(f"block_ids must be a positive multiple of {_IDS_PER_GROUP}")
    pending, count = np.empty(0, np.uint32), 0
    for chunk in chunks:
        pending = np.concatenate([pending, chunk.astype(np.uint32)])
        count = count + len(chunk)
        aligned_count = len(pending) - len(pending) % block_ids
        stream.write(pack_ids(pending[:aligned_count], bit_width))
        pending = pending[aligned_count:]
    stream.write(pack_ids(pending, bit_width))
    block_starts = np.append(np.arange(0, count, block_ids), count)
    stream.write(((block_starts * bit_width + 7) // 8).astype("<u8").tobytes())
    stream.write(struct.pack(_FOOTER_FORMAT, count, block_ids, bit_width, _MAGIC))
    return count


class PackedIdReader:
    """Random-access reader for an open file of bit-packed ids."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        self.count, self.block_ids, self.bits, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        if magic != _MAGIC:
            raise ValueError("not a whole file of packed ids")
        self._file, self._table_at = file, footer_offset - 8 * (
            self._blocks_until(self.count) + 1
        )

    def _blocks_until(self, stop: int) -> int:
        return (stop + self.block_ids - 1) // self.block_ids

    def _offset(self, block_index: int) -> int:
        return int.from_bytes(
            self._file.read_at(8, self._table_at + 8 * block_index), "little"
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, reading only two offsets and the blocks between them."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} ids")
        block_index, num_skipped = divmod(start, self.block_ids)
        byte_start = self._offset(block_index)
        byte_end = self._offset(self._blocks_until(stop))
        return unpack_ids(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.bits,
            num_skipped + stop - start,
        )[num_skipped:]
