"""Globally sort and rank a table with a single shuffle.

``rank()`` over an unpartitioned window would send every row through one task. Instead, an initial
scan materializes the sort keys, which are bucketed into ranges and counted. The counts give each
range's offset in the output, so every task can rank its own ranges independently.
"""

import math
from collections.abc import Iterator, Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, rank

from curbline.operators.joins import broadcast_if_small
from curbline.sources.tables import create_local_dataframe, temporary_table

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 25


def sort_and_rank(df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
    """Sort by ``sort_key`` and add ``output_col``: 1 plus the number of rows with a smaller key.

    The key must be a non-null integer with magnitude below 2**52, so that a double represents both
    the key and key + 0.5 exactly. The result has ``spark.sql.shuffle.partitions`` partitions of
    roughly equal size, even if one key has most of the rows. A hot key's rows are distributed
    round-robin by position, so input order must be stable across task retries, as in a file scan.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumn("_key", sort_key.cast("double"))
    with temporary_table(keyed_df.select("_key"), "sort-keys") as keys:
        boundaries = _compute_range_boundaries(
            keys, num_partitions * _RANGES_PER_PARTITION
        )
        range_sizes = dict(
            _with_range_id(keys, boundaries).groupBy("_range").count().collect()
        )
    bucketed_df = _with_range_id(keyed_df, boundaries)
    assignments = create_local_dataframe(
        df.sparkSession,
        _assign_range_partitions(range_sizes, num_partitions),
        "_range int, _earlier long, _first_part int, _part_count int",
    )
    partition_id = col("_first_part") + col("_position") % col("_part_count")
    rank_in_range = rank().over(Window.partitionBy("_part", "_range").orderBy("_key"))
    return (
        bucketed_df.withColumn("_position", monotonically_increasing_id())
        .join(broadcast_if_small(assignments), "_range")
        .withColumn("_part", partition_id.cast("int"))
        .repartitionById(num_partitions, "_part")
        .withColumn(output_col, col("_earlier") + rank_in_range)
        .sortWithinPartitions("_part", "_range", "_key")
        .select(*df.columns, output_col)
    )


def _compute_range_boundaries(df: DataFrame, num_quantiles: int) -> list[float]:
    """Compute boundaries that give each key quantile an odd range ID and each gap an even one.

    A hot key appears among the quantiles, so it gets its own range. As in Spark's own sort, the
    quantiles are estimated from a sample. This affects partition balance but never the ranks.
    """
    fraction = min(num_quantiles * _SAMPLES_PER_RANGE / max(df.count(), 1), 1.0)
    sample = sorted(
        df.select("_key").sample(fraction, seed=0).toArrow()["_key"].to_pylist()
    )
    quantiles = {0.0, *sample[:: max(len(sample) // num_quantiles, 1)]}
    return [boundary for key in sorted(quantiles) for boundary in (key, key + 0.5)]


def _with_range_id(df: DataFrame, boundaries: list[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_key", outputCol="_range"
    )
    return bucketizer.transform(df).withColumn("_range", col("_range").cast("int"))


def _assign_range_partitions(
    range_sizes: Mapping[int, int], num_partitions: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the ID, row offset, first partition and partition count of each range.

    Only single-key ranges may span partitions, since their rows share a rank and are unordered.
    """
    total, offset = sum(range_sizes.values()), 0
    for range_id, size in sorted(range_sizes.items()):
        start = offset * num_partitions // total
        end = (offset + size) * num_partitions // total
        is_single_key = range_id % 2 == 1
        yield range_id, offset, start, max(end - start, 1) if is_single_key else 1
        offset += size
