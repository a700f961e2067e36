"""Detect and index exact duplicate rows in tables without a primary key."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64

from curbline.operators.joins import broadcast_if_small
from curbline.sources.tables import materialize


def add_duplicate_index(
    df: DataFrame, output_col: str, run_length: int = 100_000
) -> DataFrame:
    """Add ``output_col``, a 1-based index over the occurrences of each distinct row.

    A row's values and index identify it regardless of file layout, row order or other rows.
    Duplicates are counted before the shuffle and exploded after it. A row that occurs more than
    ``run_length`` times is exploded in chunks that are distributed across the cluster.
    """
    count = col("_copies")
    chunk_start = col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    first_chunks = counts_df.withColumn("_first", lit(1).cast("long"))
    # Each chunk is one small row until it is exploded. Fix the partition count so that adaptive
    # query execution does not coalesce all chunks back into one task.
    remaining_chunks = (
        counts_df.filter(count > run_length)
        .withColumn(
            "_first", explode(sequence(lit(run_length + 1), count, lit(run_length)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
        )
    )
    indices = sequence(chunk_start, least(chunk_start + (run_length - 1), count))
    chunks = first_chunks.unionByName(remaining_chunks)
    return chunks.select(*df.columns, explode(indices).alias(output_col))


def repeated_rows(
    df: DataFrame, output_col: str, hashes_per_task: int = 500_000
) -> DataFrame:
    """Return each distinct row that occurs more than once, with its count in ``output_col``.

    Grouping by all columns would make every task hold all the rows it reads. Instead, row hashes
    are counted first, and only rows with a duplicate hash are compared in full. A hash collision
    costs an extra comparison but never changes the result.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(df.count() // hashes_per_task + 1, parallelism)
    duplicate_hashes = materialize(
        _find_duplicate_hashes(hashed.select("_hash"), num_tasks), "shared-hashes"
    )
    candidates = hashed.join(broadcast_if_small(duplicate_hashes), "_hash", "left_semi")
    return (
        candidates.groupBy(*df.columns)
        .agg(F.count("*").alias(output_col))
        .filter(col(output_col) > 1)
    )


def _find_duplicate_hashes(hashes: DataFrame, num_tasks: int) -> DataFrame:
    """Return the ``_hash`` values that occur more than once, counted in ``num_tasks`` tasks."""

    # Pre-aggregate each batch to reduce hot keys before the shuffle, using bounded memory.
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["_hash"].value_counts().flatten(), ["_hash", "_rows"]
            )

    return (
        hashes.mapInArrow(count_per_batch, "_hash long, _rows long")
        .repartition(num_tasks, "_hash")
        .groupBy("_hash")
        .agg(F.sum("_rows").alias("_rows"))
        .filter(col("_rows") > 1)
        .select("_hash")
    )
