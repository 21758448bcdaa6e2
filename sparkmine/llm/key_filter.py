"""A size-bounded Bloom filter for dropping non-matching join keys before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A filter has between 2**16 and 2**22 cells of 64 bits, so it never exceeds 32 MB.
_MIN_INDEX_BITS, _MAX_INDEX_BITS = 16, 22
# Each key sets four bits in one cell, selected by the key's six-bit fields at these offsets.
_HASH_BIT_OFFSETS = (0, 6, 12, 18)


class BloomFilter:
    """Broadcast Bloom filter over the 64-bit hashes in column ``key``, with no false negatives and few false positives.

    Beyond roughly 20 million keys the false positive rate rises, which slows joins but does not change their results.
    """

    def __init__(self, df: DataFrame, key: str):
        num_cells = 1 << min(
            max(df.count().bit_length() - 2, _MIN_INDEX_BITS), _MAX_INDEX_BITS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        cell_index = expr(f"int(shiftright({key}, 32) & {num_cells - 1}) AS cell")
        populated_cells = (
            df.groupBy(cell_index).agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        self._cells = df.sparkSession.sparkContext.broadcast(cells)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        matches = np.int64(1)
        cells = self._cells.value[(keys >> 32) & (len(self._cells.value) - 1)]
        for offset in _HASH_BIT_OFFSETS:
            matches = matches & (cells >> ((keys >> offset) & 63))
        return np.flatnonzero(matches)

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no job will use the filter again."""
        self._cells.destroy()
