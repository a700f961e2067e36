"""Compute exact quantiles without collecting a group's rows in one task.

Rows are first reduced to a histogram with one row per group and distinct value. The shuffle key
includes the value, so a skewed group is distributed across the cluster. ``build_histogram`` is
enough for monetary amounts, whose cardinality stays low regardless of the number of trips. Use
``build_condensed_histogram`` for high-cardinality values such as ratios and speeds.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    log2,
    percentile,
    struct,
    try_divide,
    when,
)

from curbline.operators.joins import broadcast_if_small
from curbline.sources.tables import materialize

VALUE = "value"
FREQUENCY = "frequency"

# Shifts log2 of the smallest positive double (-1074) above zero.
_EXPONENT_SHIFT = 1075
_MAX_SKETCHES = 10_000


def build_histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows per group and distinct value. Null is counted as a separate value."""
    return df.groupBy(*keys, value.alias(VALUE)).agg(count("*").alias(FREQUENCY))


def row_count() -> Column:
    """Aggregate a histogram to its number of source rows."""
    return F.sum(FREQUENCY)


def count_where(condition: Column) -> Column:
    """Aggregate a histogram to the number of source rows whose value meets the condition."""
    return F.sum(when(condition, col(FREQUENCY)).otherwise(0))


def mean() -> Column:
    """Aggregate a histogram to the mean of its non-null values, or null if there are none."""
    total = F.sum(col(VALUE) * col(FREQUENCY))
    return try_divide(total, count_where(col(VALUE).isNotNull()))


def quantile(fraction: float | Sequence[float]) -> Column:
    """Aggregate a histogram to exact, linearly interpolated quantiles of its non-null values."""
    return percentile(VALUE, fraction, col(FREQUENCY))


def build_condensed_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Sequence[float],
    bins_per_doubling: int = 256,
) -> DataFrame:
    """Build a compact histogram that preserves counts, means and the quantiles at ``fractions``.

    The first scan counts rows in narrow value bins to find the bins that contain a target rank.
    The second scan counts distinct values in those bins only. Each run of bins between them is
    collapsed into one row at its mean. Finer bins make the first shuffle larger and the second
    smaller, so they suit a small number of large groups.
    """
    values = df.select(*keys, value.alias(VALUE))
    binned_df = values.withColumn("band", _band(col(VALUE), bins_per_doubling))
    merged_bins = materialize(_merge_bins(binned_df, keys, fractions), "quantile-bands")

    # Wrap the join keys in a struct to make the join null-safe.
    join_key = struct(*keys, "band").alias("place")
    target_bins = broadcast_if_small(
        merged_bins.filter(col("band").isNotNull()).select(join_key)
    )
    target_rows = binned_df.select("*", join_key).join(
        target_bins, "place", "left_semi"
    )
    summary_rows = merged_bins.filter(col("band").isNull()).drop("band")
    return build_histogram(target_rows, keys, col(VALUE)).unionByName(summary_rows)


def limit_sketch_tasks(df: DataFrame, max_tasks: int = _MAX_SKETCHES) -> DataFrame:
    """Limit the number of tasks that read rows for ``percentile_approx``.

    Each task builds a sizable sketch per group, and a single task merges all of a group's sketches.
    """
    return df.coalesce(max_tasks)


def _band(value: Column, bins_per_doubling: int) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in the value."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_SHIFT) * bins_per_doubling)
    return when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)


def _merge_bins(
    binned_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return one row per target bin, one per run of other bins, and one for null values.

    ``band`` is null for all but the target bins.
    """
    bins = binned_df.groupBy(*keys, "band").agg(
        count("*").alias(FREQUENCY),
        count(VALUE).alias("ranked"),
        F.sum(VALUE).alias("total"),
        F.min(VALUE).alias("least"),
        F.max(VALUE).alias("most"),
    )
    bin_window = Window.partitionBy(*keys).orderBy("band")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "end": F.sum("ranked").over(bin_window),
        "last_rank": F.sum("ranked").over(group_window) - 1,
    }
    # A quantile is interpolated between the two ranks around its position.
    start = col("end") - col("ranked")
    end = col("end")
    positions = [col("last_rank") * fraction for fraction in fractions]
    is_target = reduce(
        or_, [(start <= ceil(pos)) & (end > floor(pos)) for pos in positions]
    )
    # Clamp the mean to the run's min and max; floating-point error could push it out of range.
    mean_value = try_divide(F.sum("total"), F.sum("ranked"))
    clamped_mean = least(greatest(mean_value, F.min("least")), F.max("most"))
    return (
        bins.withColumns(rank_cols)
        .withColumn("wanted", is_target)
        .withColumn(
            "stretch", when(col("ranked") > 0, count_if("wanted").over(bin_window))
        )
        .groupBy(*keys, "stretch", when(col("wanted"), col("band")).alias("band"))
        .agg(clamped_mean.alias(VALUE), row_count().alias(FREQUENCY))
        .drop("stretch")
    )
