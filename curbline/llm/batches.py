"""Helpers for running NumPy code on a DataFrame's Arrow batches with bounded memory."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

# Text processing needs about 20x the input size in memory, so batches are processed in slices.
_SLICE_BYTES = 3 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Configure the session to run this package in Python workers.

    Adds the driver's package root to the workers' ``PYTHONPATH``. Unless already set, the Arrow
    batch size is capped at about one slice, as the JVM and Python each hold several copies.
    """
    package_root = str(Path(__file__).resolve().parents[2])
    env = spark.sparkContext.environment
    python_paths = [
        path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in python_paths:
        env["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])
    # Arrow's default allocator retains far more memory than its peak usage.
    env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_SLICE_BYTES * 9 // 10))


def release_memory_after(results: Iterator[Item]) -> Iterator[Item]:
    """Yield a task's results, then release unused Arrow memory, since workers are reused."""
    yield from results
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Configure the workers for this package and apply ``func`` with ``mapInArrow``."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Configure the workers and apply ``func`` with ``applyInArrow``. Group size must be bounded."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    configure_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def text_or_empty(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that each cover a few megabytes of text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def split_text_batches(batches: Batches) -> Batches:
    """Split batches so that each holds a few megabytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_ranges(batch["text"])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
