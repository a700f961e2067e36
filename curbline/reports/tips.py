"""Tip statistics. Only card trips are included because meters do not record cash tips.

Medians are exact. They are computed from histograms whose size depends on the number of distinct
tip amounts rather than the number of trips.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    hour,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from curbline.operators import quantiles
from curbline.operators.quantiles import VALUE
from curbline.schemas import PAYMENT_CARD, PICKUP_TIME

# Below this many card trips, a zone's sample is too small to rank by tips.
MIN_ZONE_TRIPS = 1000


class Dimension(NamedTuple):
    """A grouping column for tip profiles, with its minimum trip count and ranking metric."""

    name: str
    column: str
    data_type: str
    min_trips: int
    rank_by: str


BY_PICKUP = Dimension("pickup", "pulocation", "string", MIN_ZONE_TRIPS, "median_tip")
BY_DROPOFF = Dimension("dropoff", "dolocation", "string", MIN_ZONE_TRIPS, "median_tip")
BY_HOUR = Dimension("hour", "pickup_hour", "int", 1, "median_tip")
BY_PASSENGERS = Dimension("passengers", "passenger_count", "bigint", 1, "avg_tip")
DIMENSIONS = (BY_PICKUP, BY_DROPOFF, BY_HOUR, BY_PASSENGERS)

_STACKED_KEYS = ("dimension", "group_key")


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips paid by card and add ``pickup_hour``."""
    return trips.filter(col("payment_type") == PAYMENT_CARD).withColumn(
        "pickup_hour", hour(PICKUP_TIME)
    )


def card_tip() -> Column:
    """Return the tip amount for card trips and null otherwise."""
    return when(col("payment_type") == PAYMENT_CARD, col("tip_amount"))


def build_tip_histogram(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count card trips per group and tip amount. Also supports streaming DataFrames."""
    return quantiles.build_histogram(filter_card_trips(trips), keys, col("tip_amount"))


def summarize_tips(
    histogram: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Aggregate a tip histogram into one profile per group.

    ``tipped`` counts trips whose tip is not exactly 0, including null and negative tips; with
    ``strict``, only positive tips count. The median and mean are monetary amounts and ignore nulls.
    """
    tipped_count = quantiles.count_where(
        col(VALUE) > 0 if strict else ~col(VALUE).eqNullSafe(0)
    )
    return histogram.groupBy(*keys).agg(
        quantiles.row_count().alias("trips"),
        tipped_count.alias("tipped"),
        (tipped_count / quantiles.row_count()).alias("tipped_fraction"),
        quantiles.quantile(0.5).alias("median_tip"),
        quantiles.mean().alias("avg_tip"),
    )


def build_tip_profile(
    trips: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Profile the card tips of enriched trips per group; see ``summarize_tips``."""
    return summarize_tips(build_tip_histogram(trips, keys), keys, strict)


def build_ranked_tip_profile(trips: DataFrame, dimension: Dimension) -> DataFrame:
    """Profile card tips by one dimension, sorted by its ranking metric in descending order."""
    return _rank_groups(build_tip_profile(trips, [dimension.column]), dimension)


def build_stacked_tip_profiles(
    trips: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Profile card tips across dimensions in one scan, keyed by dimension and string group key."""
    long_df = _unpivot_dimensions(trips, col("tip_amount"), dimensions)
    return summarize_tips(
        quantiles.build_histogram(long_df, _STACKED_KEYS, col(VALUE)), _STACKED_KEYS
    )


def extract_dimension_profile(profiles: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract and rank one dimension from the output of ``build_stacked_tip_profiles``.

    The result matches ``build_ranked_tip_profile`` for that dimension.
    """
    group_key = col("group_key").cast(dimension.data_type).alias(dimension.column)
    dimension_df = profiles.filter(col("dimension") == dimension.name)
    return _rank_groups(
        dimension_df.select(group_key, "*").drop(*_STACKED_KEYS), dimension
    )


def profile_tip_rates(
    trips: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Profile tips as a fraction of the pre-tip total across several dimensions.

    The rate is null if the tip is null or the pre-tip total is 0; ``rated_trips`` counts the
    trips with a non-null rate.
    """
    tip_rate = try_divide("tip_amount", col("total_amount") - col("tip_amount"))
    long_df = _unpivot_dimensions(trips, tip_rate, dimensions)
    profiles = (
        quantiles.build_condensed_histogram(long_df, _STACKED_KEYS, col(VALUE), [0.5])
        .groupBy(*_STACKED_KEYS)
        .agg(
            quantiles.row_count().alias("trips"),
            quantiles.count_where(col(VALUE).isNotNull()).alias("rated_trips"),
            quantiles.quantile(0.5).alias("median_rate"),
            quantiles.mean().alias("avg_rate"),
        )
    )
    min_trips = coalesce(
        *[when(col("dimension") == d.name, d.min_trips) for d in dimensions]
    )
    return profiles.filter(col("trips") >= min_trips)


def approximate_tip_quantiles(
    trips: DataFrame, keys: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Estimate p50, p90 and p99 card tips per group, within ``1/accuracy`` relative rank error."""
    tips = filter_card_trips(trips).filter(col("tip_amount").isNotNull())
    tip_stats = (
        quantiles.limit_sketch_tasks(tips)
        .groupBy(*keys)
        .agg(
            count("*").alias("tip_count"),
            percentile_approx("tip_amount", [0.5, 0.9, 0.99], accuracy).alias(
                "estimates"
            ),
        )
    )
    quantile_names = ("p50_tip", "p90_tip", "p99_tip")
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(quantile_names)
    ]
    return tip_stats.select(*keys, "tip_count", *quantile_columns)


def _unpivot_dimensions(
    trips: DataFrame, value: Column, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Unpivot to one row per card trip and dimension, with the value and a string group key."""
    dimension_columns = [col(d.column).cast("string").alias(d.name) for d in dimensions]
    wide_df = filter_card_trips(trips).select(value.alias(VALUE), *dimension_columns)
    return wide_df.unpivot(VALUE, None, *_STACKED_KEYS)


def _rank_groups(profile: DataFrame, dimension: Dimension) -> DataFrame:
    """Rank the groups that meet the minimum trip count, storing the position in ``place``.

    The unpartitioned window is safe because there are at most a few hundred groups.
    """
    rank_window = Window.orderBy(desc_nulls_last(dimension.rank_by), dimension.column)
    eligible_df = profile.filter(col("trips") >= dimension.min_trips)
    return eligible_df.withColumn("place", row_number().over(rank_window)).orderBy(
        "place"
    )
