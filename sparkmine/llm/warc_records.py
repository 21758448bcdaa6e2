"""Serialize and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Header of a gzip member with the "sl" (skip lengths) extra field, which holds its compressed and uncompressed sizes.
_SIZED_MEMBER = "<4s6x6sII"
_SIZED_MEMBER_BYTES = struct.calcsize(_SIZED_MEMBER)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_COMPRESSION_LEVEL = 3
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_STEP_BYTES = 768

# Headers keyed by lowercase name, and a lazy reader for the content block that is valid until the iterator advances.
WarcRecord = tuple[dict[str, str], Callable[[], bytes]]


def format_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record, omitting null headers and percent-encoding control characters in the rest."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    header_text = "\r\n".join(
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
    )
    record = b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)
    if not compress:
        return record
    body = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    sizes = _SIZED_MEMBER_BYTES + len(body), len(record)
    return struct.pack(_SIZED_MEMBER, _GZIP_WITH_EXTRA, _SKIP_LENGTHS, *sizes) + body


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the header of a WARC record: {raw_headers[:40]!r}")
    return headers


def _require_bytes(data: bytes, size: int) -> bytes:
    if len(data) < size:
        raise EOFError("a WARC record is cut short")
    return data[:size]


def _parse_gzip_member(member: bytes) -> WarcRecord:
    """Parse the WARC headers in a gzip member, decompressing the content block only on demand."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = decompressor.decompress(member, _HEADER_STEP_BYTES)
    while not (separator := _BLANK_LINE.search(buffer)):
        chunk = decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
        if not chunk:
            raise EOFError("a WARC record ends within its headers")
        buffer += chunk
    headers = _parse_headers(buffer[: separator.start()])

    def read_block() -> bytes:
        remaining = (
            b""
            if decompressor.eof
            else decompressor.decompress(decompressor.unconsumed_tail)
        )
        return _require_bytes(
            buffer[separator.end() :] + remaining, int(headers["content-length"])
        )

    return headers, read_block


def _iter_stream_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while line.startswith(b"WARC/") and (header_line := stream.readline()).strip():
            lines.append(header_line)
        headers = _parse_headers(b"".join(lines))
        size = int(headers["content-length"])
        block_end = stream.tell() + size
        yield headers, lambda: _require_bytes(stream.read(size), size)
        stream.seek(block_end)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable stream, parsing headers eagerly and reading content blocks lazily.

    Unread blocks are skipped with a seek in uncompressed files, and stay compressed in gzip members that
    declare their size. In other gzip files they must be decompressed, but are then discarded.
    """
    while prefix := stream.read(_SIZED_MEMBER_BYTES):
        magic, extra, size, _ = struct.unpack(
            _SIZED_MEMBER, prefix.ljust(_SIZED_MEMBER_BYTES, b"\0")
        )
        if (magic, extra) != (_GZIP_WITH_EXTRA, _SKIP_LENGTHS) or size < len(prefix):
            stream.seek(-len(prefix), io.SEEK_CUR)
            yield from _iter_stream_records(
                gzip.open(stream) if prefix.startswith(b"\x1f\x8b") else stream
            )
            return
        yield _parse_gzip_member(
            _require_bytes(prefix + stream.read(size - len(prefix)), size)
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers store bodies already decoded; those are returned unchanged."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(;.*)?\s*", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        if not chunks[-1]:
            return b"".join(chunks)
        stream.readline()
    return body


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header section, including the start line, and its payload."""
    raw_headers, body = [*_BLANK_LINE.split(block, maxsplit=1), b""][:2]
    is_chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", raw_headers)
    return raw_headers.decode(errors="replace"), (
        _decode_chunked_body(body) if is_chunked else body
    )
