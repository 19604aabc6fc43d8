"""Hadoop FileSystem helpers for operations that Spark's readers do not provide, on any supported file system."""

from __future__ import annotations

import re
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves to the same location in every task."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the entries of a directory, or the file itself if ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain a file named ``marker``."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    fs, pattern = _resolve_path(spark, f"{escaped_parent}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str, limit: int = 1 << 30) -> bytes:
    """Read up to ``limit`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(limit))


def read_if_intact(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Return empty bytes if it is missing or the file system reports it as corrupt or truncated."""
    try:
        return read_bytes(spark, path) if exists(spark, path) else b""
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return b""
        raise


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()
