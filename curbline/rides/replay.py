"""Replay one day of rides as messages to exercise the streaming consumer with real traffic.

Events before the configured start hour are published as slice 0; the rest follow in short slices.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, pmod, unix_seconds

from curbline.functions.clock import DAY, HOUR, parse_day, within_days
from curbline.rides.events import (
    counts_by_type,
    encode_messages,
    explode_trip_events,
    with_uuids,
)
from curbline.sources.topics import Topic

DEFAULT_SERVICE_DAY = date(2024, 9, 3)


@dataclass(frozen=True)
class SliceConfig:
    """The hour at which time slicing starts, and the duration of each slice in seconds."""

    first_hour: int = 20
    seconds: int = 30

    @property
    def count(self) -> int:
        """The number of slices in a day, including slice 0."""
        return 1 + len(range(self.first_hour * HOUR, DAY, self.seconds))

    def slice_of_event(self) -> Column:
        """Return the ``slice`` index for an event's time of day."""
        elapsed_seconds = (
            pmod(unix_seconds("event_time"), lit(DAY)) - self.first_hour * HOUR
        )
        slice_index = greatest(floor(elapsed_seconds / self.seconds) + 1, lit(0))
        return slice_index.cast("int").alias("slice")


DEFAULT_SLICE_CONFIG = SliceConfig()


def get_service_day_events(rides: DataFrame, service_day: date | str) -> DataFrame:
    """Return the events of rides that both start and end on the given day."""
    day = parse_day(service_day)
    on_service_day = within_days("pickup_datetime", day, day) & within_days(
        "dropoff_datetime", day, day
    )
    return explode_trip_events(rides.filter(on_service_day))


def replay_day(
    rides: DataFrame,
    topic: Topic,
    service_day: date | str = DEFAULT_SERVICE_DAY,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> None:
    """Publish a day's events, keyed by zone, in slice order with no delay between slices."""
    events = with_uuids(get_service_day_events(rides, service_day))
    topic.publish(encode_messages(events.select("*", slice_config.slice_of_event())))


def build_slice_manifest(
    rides: DataFrame,
    service_day: date | str = DEFAULT_SERVICE_DAY,
    slice_config: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Return each slice's event counts and the ongoing trips the stream should report after it."""
    events = get_service_day_events(rides, service_day).select(
        slice_config.slice_of_event(), "event_type"
    )
    all_slices = rides.sparkSession.range(slice_config.count, numPartitions=1).select(
        col("id").cast("int").alias("slice")
    )
    ongoing_trips = F.sum(col("pickups") - col("dropoffs")).over(
        Window.orderBy("slice")
    )
    return (
        events.unionByName(all_slices, allowMissingColumns=True)
        .groupBy("slice")
        .agg(*counts_by_type())
        .withColumn("ongoing_trips", ongoing_trips)
    )
