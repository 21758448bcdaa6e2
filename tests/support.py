"""Test helpers for writing small tables and files and comparing results."""

import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkmine.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(folder, tables):
    """Write each table in ``SCHEMAS`` to Parquet from ``{name: rows}``; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[type_name])
                for column, type_name in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), name)
        )
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def _to_sorted_pandas(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_matches_sql(df, folder, sql):
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-10
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(df, expected, tolerance=1e-9):
    actual = collect_sorted_rows(df)
    expected = sorted(
        map(tuple, expected),
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, tolerance, tolerance) if isinstance(v, float) else v
            for v in expected_row
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def load_tensors(folder, model_name):
    rows = fetch_sql_rows(
        folder,
        f"SELECT * FROM model_weights WHERE starts_with(tensor, '{model_name}.')",
    )
    return {
        name.removeprefix(f"{model_name}."): np.reshape(values, shape)
        for name, shape, values in rows
    }


def encode_png(pixels):
    """Encode a ``(row, column, channel)`` byte array with 1 to 4 channels as a PNG."""

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels)
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )
