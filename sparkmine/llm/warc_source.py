"""The ``warc`` data source, which reads and writes web archives as tables of records.

Each column maps to the WARC header of the same name: ``target_uri`` to ``WARC-Target-URI``, and likewise for others
such as ``ip_address``. The exceptions are ``record_type``, ``content_type`` and ``content_length``; ``headers``,
a map of all headers; ``file``; and ``http_headers`` and ``payload``, the two parts of the record's content block.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from gzip import BadGzipFile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from sparkmine.llm.warc_records import format_record, read_records, split_http
from sparkmine.sources.filesystem import resolve_arrow_path, qualify_path

HEADER_COLUMNS = (
    "record_type string, record_id string, date string, target_uri string, content_type string, "
    "content_length bigint, payload_digest string, refers_to string, headers map<string, string>, file string"
)
ALL_COLUMNS = f"{HEADER_COLUMNS}, http_headers string, payload binary"
DEFAULT_FILE_BYTES = 128 << 20
_BLOCK_COLUMNS = {"http_headers", "payload"}
_IRREGULAR_HEADERS = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_ROW_BYTES = 1 << 10

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = (
        word.upper() if word in ("id", "ip", "uri") else word.title()
        for word in column.split("_")
    )
    return _IRREGULAR_HEADERS.get(column, "-".join(["WARC", *words]))


def _get_filter_column(predicate: source.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, source.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: source.Filter, value: object) -> bool | None:
    """Evaluate a predicate on a column value using SQL three-valued logic, where ``None`` means unknown."""
    match predicate:
        case source.Not():
            child_result = _evaluate_filter(predicate.child, value)
            return None if child_result is None else not child_result
        case source.IsNull() | source.IsNotNull():
            return (value is None) == isinstance(predicate, source.IsNull)
        case source.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case source.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_block_columns(headers: Mapping[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    return dict(zip(("http_headers", "payload"), split_http(block)))


class WarcReader(source.DataSourceReader):
    """Reads the ``.warc`` and ``.warc.gz`` files at or below a path.

    The ``pushConditions`` option enables filter pushdown: header filters are evaluated before a record's block is read,
    and ``file`` filters before a file is opened. Spark keeps applying pushed filters to every later use of the same
    DataFrame, so only enable it through ``read_warc``. Blocks are skipped unless the schema includes a block column.
    Other options: ``maxPartitionBytes``, and ``ignoreCorruptFiles`` to keep the records read before any corruption.
    """

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema, self.path = schema, options["path"]
        self.partition_bytes = int(options.get("maxPartitionBytes", DEFAULT_FILE_BYTES))
        self.ignore_corrupt = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self.takes_conditions = options.get("pushConditions", "false").lower() == "true"
        header_fields = [
            field
            for field in schema
            if field.name not in {*_BLOCK_COLUMNS, "headers", "file"}
        ]
        if invalid_cols := [
            field.name
            for field in header_fields
            if not isinstance(field.dataType, (StringType, IntegralType))
        ]:
            raise ValueError(
                f"header columns must be strings or integers: {invalid_cols}"
            )
        self.header_of = {
            field.name: header_name(field.name).lower() for field in header_fields
        }
        self.numeric = [
            field.name
            for field in header_fields
            if isinstance(field.dataType, IntegralType)
        ]
        self.conditions: list[tuple[str, source.Filter]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down filters on header columns and ``file``, and return the rest for Spark to evaluate."""
        pushable_cols = {*self.header_of, "file"} if self.takes_conditions else set()
        self.conditions = [
            (_get_filter_column(f), f)
            for f in filters
            if _get_filter_column(f) in pushable_cols
        ]
        return [f for f in filters if _get_filter_column(f) not in pushable_cols]

    def _wanted(self, values: Mapping[str, object]) -> bool:
        return all(
            _evaluate_filter(predicate, values[column])
            for column, predicate in self.conditions
            if column in values
        )

    def _files(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_arrow_path(self.path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            entry
            for entry in entries
            if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
        ]

    def partitions(self) -> Sequence[source.InputPartition]:
        """Bin-pack whole files, largest first, into partitions of up to ``maxPartitionBytes``."""
        file_groups, remaining_bytes = [], -1
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if self._wanted({"file": file.path}):
                if file.size > remaining_bytes:
                    file_groups.append([])
                    remaining_bytes = self.partition_bytes
                file_groups[-1].append(file.path)
                remaining_bytes -= file.size
        return [source.InputPartition(group) for group in file_groups or [[]]]

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            try:
                for headers, read_block in read_records(stream):
                    row = {
                        column: headers.get(name)
                        for column, name in self.header_of.items()
                    }
                    row |= {column: _parse_int(row[column]) for column in self.numeric}
                    if self._wanted(row):
                        block = (
                            _parse_block_columns(headers, read_block())
                            if needs_block
                            else {}
                        )
                        yield {**row, "headers": headers, "file": path, **block}
            except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
                if not self.ignore_corrupt:
                    raise ValueError(f"{path} is damaged: {error}") from error

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's records that match the pushed filters, in batches of bounded size."""
        filesystem = resolve_arrow_path(self.path)[0]
        schema = to_arrow_schema(self.schema)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(filesystem, path):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Appends WARC files to a directory. Requires the columns ``record_type``, ``record_id`` and ``date``.

    Tasks write temporary files, which readers ignore. On job commit, only the files of successful tasks
    are renamed to their final paths, so task retries do not produce duplicate records.
    Options: ``compression`` (``gzip`` or ``none``) and ``maxFileBytes``.
    """

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        if missing := {"record_type", "record_id", "date"}.difference(schema.names):
            raise ValueError(f"WARC records need the columns {sorted(missing)}")
        self.path = options["path"]
        self.file_bytes = int(options.get("maxFileBytes", DEFAULT_FILE_BYTES))
        self.suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]
        derived_cols = {*_BLOCK_COLUMNS, "headers", "file", "content_length"}
        self.header_of = {
            name: header_name(name) for name in schema.names if name not in derived_cols
        }

    def _record(self, row: dict) -> bytes:
        headers = {name: row[column] for column, name in self.header_of.items()}
        if row.get("headers"):
            reserved_names = {"content-length", *map(str.lower, headers)}
            headers |= {
                name: value
                for name, value in row["headers"]
                if name.lower() not in reserved_names
            }
        http_headers = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode() + b"\r\n\r\n"
        )
        return format_record(
            headers,
            http_headers + (row.get("payload") or b""),
            self.suffix.endswith(".gz"),
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Write a task's rows to temporary files, rolling over to a new file at ``maxFileBytes``."""
        filesystem, root = resolve_arrow_path(self.path)
        filesystem.create_dir(root)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        temp_paths = []
        for first_record in records:
            temp_paths.append(f"{root}/part-{uuid.uuid4().hex}{self.suffix}.open")
            with filesystem.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return _WarcCommitMessage(temp_paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Rename the temporary files to their final paths."""
        filesystem, _ = resolve_arrow_path(self.path)
        for message in messages:
            for temp_path in message.paths:
                filesystem.move(temp_path, temp_path.removesuffix(".open"))


class WarcDataSource(source.DataSource):
    """Web archive data source for ``spark.read.format("warc")`` and ``DataFrame.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ALL_COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to them or choose a new folder"
            )
        return WarcWriter(schema, self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = ALL_COLUMNS,
    where: Column | str | None = None,
    **options: object,
) -> DataFrame:
    """Read ``columns`` from the records that match ``where``, pushing down any predicates on headers.

    Spark keeps one set of pushed filters per loaded source, even if the DataFrame is then filtered in
    several ways. The result therefore blocks pushdown of later filters, which makes it safe to reuse.
    """
    register_warc(spark)
    df = spark.read.load(
        qualify_path(spark, path), "warc", columns, pushConditions=True, **options
    )
    # Pushdown barrier: the optimizer never moves a filter past a nondeterministic one.
    return (df if where is None else df.where(where)).where(spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, **options: object) -> None:
    """Append one WARC record per row to the directory ``path``."""
    register_warc(df.sparkSession)
    df.write.save(qualify_path(df.sparkSession, path), "warc", "append", **options)
