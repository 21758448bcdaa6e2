"""Array column helpers and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Split an array column into one named column per element."""
    return [
        expr(f"`{array_col}`[{index}] AS `{name}`") for index, name in enumerate(names)
    ]


def assemble(columns: Sequence[str], value_type: str = "double") -> Column:
    """Combine the named columns into one feature vector."""
    return expr(
        f"array({', '.join(f'cast(`{name}` AS {value_type})' for name in columns)})"
    )


def _binary_to_numpy(column: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(value, np.uint8) for value in column.to_pylist()]
    return (
        np.stack(rows) if len(set(map(len, rows))) == 1 else np.fromiter(rows, object)
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array.

    Lists must have equal lengths and become the rows of a matrix. Binary values also become a matrix
    if their lengths are equal, and an object array of byte arrays otherwise.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return _binary_to_numpy(column)
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    lengths = pc.unique(pc.list_value_length(column)).to_pylist() or [0]
    if len(lengths) > 1 or None in lengths:
        raise ValueError(f"vectors must all have one length; found {lengths[:5]}")
    return (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), lengths[0])
    )


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow. Rows of a uint8 matrix become binary values; other matrices become lists."""
    if values.ndim == 1:
        return pa.array(values)
    if values.dtype == np.uint8:
        return pa.array([row.tobytes() for row in values], pa.binary())
    offsets = np.arange(len(values) + 1) * int(np.prod(values.shape[1:]))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a NumPy function over a matrix of rows as an Arrow UDF that preserves nulls."""

    def apply(column: pa.Array) -> pa.Array:
        if column.null_count == len(column):
            return pa.nulls(len(column))
        results = to_arrow(func(to_numpy(column.drop_null())))
        if not column.null_count:
            return results
        valid_mask = to_numpy(column.is_valid())
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return arrow_udf(apply, return_type)


def with_group_keys(
    group: pa.Table, keys: Sequence[str], columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Build the output table of a grouped map function: the group's keys on every row, followed by ``columns``."""
    arrays = {
        name: to_arrow(values) if isinstance(values, np.ndarray) else values
        for name, values in columns.items()
    }
    num_rows = len(next(iter(arrays.values())))
    return pa.table(
        {**{key: pa.repeat(group[key][0], num_rows) for key in keys}, **arrays}
    )
