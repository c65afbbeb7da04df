"""Folder listing and marker file utilities for any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The file must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def escaped(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``modificationTime`` and ``length`` of non-hidden files without opening them."""
    return spark.read.load(
        escaped(folder), "binaryFile", recursiveFileLookup=True
    ).drop("content")


def list_visible_entries(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """List a folder lazily, skipping entries that Spark treats as hidden. A missing folder yields nothing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        entry = FileEntry(status.getPath().toString(), status.isDirectory())
        if not entry.name.startswith(("_", ".")):
            yield entry


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]
