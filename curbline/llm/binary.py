"""Column expressions for splitting and concatenating binary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
)


def split_bytes(value: Column, chunk_size: int) -> Column:
    """Split into ``chunk_size``-byte chunks. The last may be shorter; empty input yields none."""
    starts = sequence(lit(1), greatest(length(value), lit(1)), lit(chunk_size))
    chunks = transform(starts, lambda start: substring(value, start, lit(chunk_size)))
    return F.filter(chunks, lambda chunk: length(chunk) > 0)


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. The casts do not validate or modify the bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")
