"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_DIGITS = 9


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an encoded URI with a scheme, for code that is unaware of Spark's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for code that would resolve a relative path differently."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a path or glob pattern and their total size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summaries = [
        file_system.getContentSummary(status.getPath())
        for status in file_system.globStatus(hadoop_path)
    ]
    return sum(s.getFileCount() for s in summaries), sum(
        s.getLength() for s in summaries
    )


def numbered(prefix: str, number: int, suffix: str = "") -> str:
    """Build a path with a zero-padded number, so that paths sort in numeric order."""
    return f"{prefix}{number:0{_DIGITS}d}{suffix}"


def iter_path_numbers(
    spark: SparkSession, prefix: str, suffix: str = ""
) -> Iterator[int]:
    """Yield the numbers of existing :func:`numbered` paths in descending order."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{prefix}{'[0-9]' * _DIGITS}{suffix}"
    )
    for status in reversed(file_system.globStatus(pattern) or ()):
        yield int(status.getPath().toString().removesuffix(suffix)[-_DIGITS:])


def get_max_path_number(spark: SparkSession, prefix: str, suffix: str = "") -> int:
    """Return the highest number from :func:`iter_path_numbers`, or 0 if there is none."""
    return next(iter_path_numbers(spark, prefix, suffix), 0)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
