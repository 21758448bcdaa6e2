"""File listing and small-file I/O on the cluster's configured file system."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import closing
from itertools import islice
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_ENTRIES_TO_INSPECT = 1000


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow file system and a path within it, for direct access from tasks."""
    scheme, authority = urlsplit(path)[:2]
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, root.rstrip("/") + path.removeprefix(f"{scheme}:").removeprefix(
        f"//{authority}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and host, so tasks do not mistake it for a local path."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def qualify_folder(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but raise if ``path`` is not an existing folder."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.isDirectory(hadoop_path):
        raise NotADirectoryError(f"not a folder: {path}")
    return qualify_path(spark, path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file or a folder with a ``_SUCCESS`` marker."""
    return is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    hadoop_fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or []
    )


def find_non_spark_entry(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, else the first entry not named like Spark output, if any.

    Only the first ``_ENTRIES_TO_INSPECT`` entries are checked.
    """
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    if hadoop_fs.isFile(hadoop_path):
        return path
    names = (
        status.getPath().getName()
        for status in islice(hadoop_fs.listStatus(hadoop_path), _ENTRIES_TO_INSPECT)
    )
    return next(
        (name for name in names if not re.match(r"[_.]|part-|\w+=", name)), None
    )


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, else search it recursively for any non-hidden, non-empty file."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        raise FileNotFoundError(f"input is missing: {path}")
    if hadoop_fs.isFile(hadoop_path):
        return path
    children = hadoop_fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        status = children.next()
        child_path = status.getPath().toString()
        if base_name(child_path).startswith(("_", ".")) or (
            status.isFile() and status.getLen() == 0
        ):
            continue
        if data_file := find_data_file(spark, child_path):
            return data_file
    return None


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a possibly compressed text file. Return an empty string if the file is empty."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(hadoop_fs.open(hadoop_path))
        if codec
        else hadoop_fs.open(hadoop_path)
    )
    with closing(
        jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    ) as reader:
        return (reader.readLine() or "").removeprefix("\ufeff")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    hadoop_fs, hadoop_path = _resolve(spark, source)
    if not hadoop_fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve(spark, temp_path)
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/stage-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return path


def remove_session_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by ``make_session_folder``. Other paths are ignored."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if hadoop_fs.cancelDeleteOnExit(hadoop_path):
        hadoop_fs.delete(hadoop_path, True)
