"""Shard by best-fit decreasing: assign the largest group first, to the fullest shard it fits in.

Groups of equal size are interchangeable, so Spark aggregates the rows into a histogram of group
sizes, the driver plans the packing from it, and Spark assigns each size's groups to shards according
to the plan. Sizes are rounded up to 12 significant bits (an increase of under 0.05%), which bounds
the histogram at about 100,000 entries for any input.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from curbline.llm.gap_tree import GapTree
from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import scratch_tables
from curbline.sources.tables import materialize, create_local_dataframe

# Storage overhead per document, in addition to its text.
RECORD_BYTES = 8

_SIZE_PRECISION = 12
_ROWS_PER_SALT_BUCKET = 100_000
_MIN_SALT_BUCKETS = 64
_RANKS_PER_BIN = 1024


class ShardRange(NamedTuple):
    """The shard assignment for groups of a given size with ranks in ``[first, stop)``."""

    size: int
    first: int
    stop: int
    shard: int


def compute_document_sizes(
    documents: DataFrame, group: Column | None = None
) -> DataFrame:
    """Replace ``text`` with the record's ``size`` in bytes and a hash of its ``group`` key.

    By default, identical texts form a group. A null text or group is treated as an empty string.
    """
    text = coalesce("text", lit(""))
    group_key = text if group is None else coalesce(group.cast("string"), lit(""))
    size = octet_length(text).cast("long") + RECORD_BYTES
    return documents.withColumns({"size": size, "group": unhex(md5(group_key))}).drop(
        "text"
    )


def shard_by_capacity(df: DataFrame, capacity: int) -> DataFrame:
    """Add ``shard`` and ``slot``, using as few shards of ``capacity`` bytes as the heuristic finds.

    Requires ``doc_id``, a positive ``size`` and a non-null ``group``, as produced by
    ``compute_document_sizes``. Groups are never split; an oversized group gets its own shard. Slots
    are contiguous from 0 within each shard, in a pseudorandom order that depends only on the rows.
    Ties go to the first shard. Duplicate rows and null ids get their own slots. Other columns are
    preserved, ``shard`` and ``slot`` are overwritten, and empty input yields empty output.
    """
    return _assign_shards(df, partial(best_fit_decreasing, capacity=capacity))


def shard_evenly(df: DataFrame, shards: int) -> DataFrame:
    """Like ``shard_by_capacity``, but with a fixed number of shards of nearly equal size.

    Oversized groups get their own shards, and the capacity is the average size of the remaining ones.
    """

    def plan_shards(size_counts: Mapping[int, int]) -> Iterator[ShardRange]:
        return best_fit_decreasing(
            size_counts, target_shard_size(size_counts, shards), shards
        )

    return _assign_shards(df, plan_shards)


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new path, partitioned by shard and sorted by slot.

    Documents are joined to ``assignments`` on ``doc_id``, which must be unique for this step.
    """
    shard_cols = ("shard", "slot")
    sharded = documents.drop(*shard_cols).join(
        assignments.select("doc_id", *shard_cols), "doc_id"
    )
    sharded.orderBy(*shard_cols).write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int, shards: int | None = None
) -> Iterator[ShardRange]:
    """Yield shard assignments for a histogram of group sizes.

    A group that fits in no shard starts a new one or, if the number of ``shards`` is fixed, goes to
    the least loaded shard.
    """
    gaps, num_open = GapTree(), shards or 0
    for shard in range(num_open):
        gaps.add(capacity, shard)
    for size, count in sorted(size_counts.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            if best_fit := gaps.pop_tightest(size):
                gap, shard = best_fit
            elif shards:
                gap, shard = gaps.pop_widest()
            else:
                gap = capacity
                shard = num_open
                num_open = num_open + 1
            # Assign in bulk: a shard remains the best fit as long as groups of this size fit in it.
            num_to_assign = min(max(gap // size, 1), count - num_assigned)
            yield ShardRange(size, num_assigned, num_assigned + num_to_assign, shard)
            num_assigned += num_to_assign
            gaps.add(gap - num_to_assign * size, shard)


def target_shard_size(size_counts: Mapping[int, int], shards: int) -> int:
    """Return the average bytes per shard, excluding oversized groups and their dedicated shards."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    total_bytes = sum(size * count for size, count in size_counts.items())
    for size, count in sorted(size_counts.items(), reverse=True):
        if size * shards <= total_bytes:
            break
        total_bytes = total_bytes - size * count
        shards = shards - count
    return -(-total_bytes // shards)


def _assign_shards(
    df: DataFrame, planner: Callable[[Mapping[int, int]], Iterator[ShardRange]]
) -> DataFrame:
    with scratch_tables(df.sparkSession, "sharding") as store:
        # Nest the input columns in a struct to avoid name collisions with intermediate columns.
        row_struct = struct("*").alias("row")
        staged = store(
            df.drop("shard", "slot").select("doc_id", "size", "group", row_struct)
        )
        num_buckets = max(
            math.ceil(staged.count() / _ROWS_PER_SALT_BUCKET), _MIN_SALT_BUCKETS
        )
        groups = store(
            staged.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
        )
        size_counts = dict(groups.groupBy("size").count().collect())
        schema = "size long, first long, stop long, shard int"
        ranges = create_local_dataframe(df.sparkSession, planner(size_counts), schema)
        assignments = store(
            _join_shard_ranges(
                _add_salted_rank(groups, "size", ["group"], num_buckets), ranges
            )
        )
        sharded = store(staged.join(broadcast_if_within_limits(assignments), "group"))
        ranked = _add_salted_rank(sharded, "shard", ["doc_id", "group"], num_buckets)
        return materialize(
            ranked.select("row.*", "shard", col("rank").alias("slot")), "shards"
        )


def _round_up_size(size: Column) -> Column:
    step = F.pow(2, greatest(length(F.bin(size)) - _SIZE_PRECISION, lit(0))).cast(
        "long"
    )
    return size + pmod(-size, step)


def _join_shard_ranges(groups: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range-join ranked groups to their shards, binning ranks to limit comparisons per group."""

    def to_bin(rank: Column) -> Column:
        return floor(rank / _RANKS_PER_BIN)

    bins = explode(sequence(to_bin(col("first")), to_bin(col("stop") - 1)))
    return (
        groups.withColumn("page", to_bin(col("rank")))
        .join(ranges.withColumn("page", bins), ["size", "page"])
        .filter((col("rank") >= col("first")) & (col("rank") < col("stop")))
        .select("group", "shard")
    )


def _add_salted_rank(
    df: DataFrame, key: str, id_cols: list[str], num_buckets: int
) -> DataFrame:
    """Add ``rank``, a zero-based row number within each ``key``.

    Rows are salted into buckets by a hash of ``id_cols``. Each bucket is numbered independently and
    offset by the row count of preceding buckets, so a hot key is not concentrated in a single task.
    """
    salted = df.withColumn("lane", pmod(xxhash64(*id_cols), lit(num_buckets)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("lane")
    ) - col("count")
    offsets = (
        salted.groupBy(key, "lane")
        .count()
        .select(key, "lane", preceding_count.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(key, "lane").orderBy(*id_cols)) - 1
    )
    return salted.join(offsets, [key, "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )
