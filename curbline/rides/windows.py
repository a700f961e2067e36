"""Sliding-window pickup and dropoff counts per zone, and busiest-zone rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, max_by, row_number, window

from curbline.functions.clock import MINUTE, period_start
from curbline.operators.ranking import first_per_group
from curbline.rides.events import is_trip_event
from curbline.trips.enrichment import attach_zone

# Five-minute windows, starting on every minute boundary.
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"


def sliding_window() -> Column:
    """Return the sliding event-time window as a grouping column named ``window``."""
    return window("event_time", WINDOW_LENGTH, WINDOW_SLIDE)


def window_bounds() -> list[Column]:
    """Return the ``window_start`` (inclusive) and ``window_end`` (exclusive) columns."""
    return [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]


def filter_countable_events(events: DataFrame) -> DataFrame:
    """Keep pickups and dropoffs with a non-null timestamp and zone ID."""
    return events.filter(is_trip_event()).dropna(subset=["event_time", "location_id"])


def attach_zone_labels(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Join zone labels onto the window counts, dropping zones that are not in the lookup."""
    return attach_zone(counts, zones).select(
        "window_start",
        "window_end",
        "location_id",
        "event_type",
        "location",
        "event_count",
    )


def count_historical_windows(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count historical events per window, zone and event type, for zones in the lookup.

    Events are pre-aggregated by minute, so only the aggregates are expanded into five windows.
    Repartitioning by window and event type lets zones be ranked without another shuffle.
    """
    minute_start = period_start("event_time", MINUTE).alias("event_time")
    minute_counts = (
        filter_countable_events(events)
        .groupBy(minute_start, "location_id", "event_type")
        .count()
    )
    counts = (
        minute_counts.withColumn("window", sliding_window())
        .select(*window_bounds(), "location_id", "event_type", "count")
        .repartition("window_start", "event_type")
        .groupBy("window_start", "window_end", "location_id", "event_type")
        .agg(F.sum("count").alias("event_count"))
    )
    return attach_zone_labels(counts, zones)


def get_busiest_per_group(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's top row by count, breaking ties by earliest window, then lowest ID."""
    return first_per_group(
        counts, keys, [desc("event_count"), "window_start", "location_id"]
    )


def get_busiest_per_window(counts: DataFrame) -> DataFrame:
    """Return the busiest pickup zone and the busiest dropoff zone for each window."""
    return get_busiest_per_group(counts, ["window_start", "event_type"]).select(
        "window_start",
        "window_end",
        "event_type",
        "location_id",
        "location",
        "event_count",
    )


def build_zone_leaderboard(counts: DataFrame) -> DataFrame:
    """Return how often each zone ranked first, its peak count and its earliest peak window."""
    rank_window = Window.partitionBy("window_start", "event_type")
    is_busiest = (
        row_number().over(rank_window.orderBy(desc("event_count"), "location_id")) == 1
    )
    group_keys = ("event_type", "location_id", "location")
    stats_by_count = (
        counts.withColumn("won", is_busiest)
        .groupBy(*group_keys, "event_count")
        .agg(
            count_if("won").alias("wins"), F.min("window_start").alias("first_reached")
        )
    )
    return stats_by_count.groupBy(*group_keys).agg(
        F.sum("wins").alias("windows_won"),
        F.max("event_count").alias("peak_count"),
        max_by("first_reached", "event_count").alias("peak_window_start"),
    )
