"""Read files of any size as byte streams, using Spark's file systems and credentials.

The ``binaryFile`` source loads each file into memory and is limited to 2 GB. The text source
streams instead: with Hadoop's pass-through codec it neither decompresses nor splits a file, so a
single task receives its bytes in order as delimited chunks. The task then restores the separators.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from curbline.llm.batches import Batches, map_batches, to_list

# In compressed data, any two-byte sequence occurs about once every 64 KB.
_SEPARATOR = b"\r\n"


def map_files(
    spark: SparkSession,
    path: str,
    extensions: Sequence[str],
    parse_file: Callable[[io.BufferedReader], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``parse_file`` to each file under ``path`` with a matching extension and union the rows."""

    def parse_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*map(to_list, batch.columns), strict=True)
        )
        for (_, size), file_rows in groupby(rows, lambda row: row[:2]):
            yield from parse_file(
                io.BufferedReader(_ReassembledFile((row[2] for row in file_rows), size))
            )

    dfs = [
        map_batches(
            _read_delimited_chunks(spark, path, extension), parse_partition, schema
        )
        for extension in extensions
    ]
    return reduce(lambda acc, df: acc.union(df), dfs)


def _read_delimited_chunks(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read the byte chunks between separators, each with its file's path hash and size."""
    # The codec's config key differs between Hadoop builds.
    codec = getattr(spark._jvm, "org.apache.hadoop.io.compress.PassthroughCodec")
    passthrough_options = {
        "io.compression.codecs": codec.CLASSNAME,
        codec.OPT_EXTENSION: extension,
    }
    chunks_df = spark.read.options(**passthrough_options).text(
        path,
        lineSep=_SEPARATOR.decode(),
        pathGlobFilter=f"*{extension}",
        recursiveFileLookup=True,
    )
    return chunks_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        col("value").cast("binary"),
    )


class _ReassembledFile(io.RawIOBase):
    """A file rebuilt from its chunks. Its size determines whether it ends with a separator."""

    def __init__(self, chunks: Iterator[bytes], size: int) -> None:
        self._parts = (chunk + _SEPARATOR for chunk in chunks)
        self._part, self._unread = memoryview(b""), size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._part = self._part or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._part), self._unread)
        buffer[:size] = self._part[:size]
        self._part, self._unread = self._part[size:], self._unread - size
        return size
