"""Utilities for any file system that Spark supports. They never read or write table rows."""

import time
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_ESCAPE_GLOB = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths that exist, skipping the lookup where the parent directory is missing."""
    parents = {path.rpartition("/")[0] for path in paths}
    parents = {parent for parent in parents if exists(spark, parent)}
    return [
        path
        for path in paths
        if path.rpartition("/")[0] in parents and exists(spark, path)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return unquote(uri).translate(_ESCAPE_GLOB)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def publish_file(
    spark: SparkSession, source: str, target: str, modified_ms: int
) -> None:
    """Set a completed file's modification time, then move it to make it visible to readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    fs.setTimes(hadoop_path, modified_ms, -1)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory whose path starts with ``prefix``, and delete it on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class ExpiringFolders:
    """Tracks a sequence of directories and deletes superseded ones after a grace period.

    Pre-existing directories are used but never deleted.
    """

    def __init__(self, spark: SparkSession, grace_seconds: float) -> None:
        self._spark = spark
        self._grace_seconds = grace_seconds
        self._current: str | None = None
        self._superseded: deque[tuple[float, str]] = deque()

    @contextmanager
    def successor(self, path: str) -> Iterator[None]:
        """Rotate to ``path`` after the ``with`` block writes it, and delete expired directories."""
        is_new = not exists(self._spark, path)
        yield
        if self._current:
            self._superseded.append(
                (time.monotonic() + self._grace_seconds, self._current)
            )
        self._current = path if is_new else None
        while self._superseded and self._superseded[0][0] <= time.monotonic():
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, self._superseded.popleft()[1]
            )
            fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
