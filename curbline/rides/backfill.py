"""Backfill the date-partitioned history of ride pickup and dropoff events."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from curbline.functions.clock import parse_day, utc_date, within_days
from curbline.rides.events import explode_trip_events, filter_complete_rides, with_uuids
from curbline.schemas import EVENT_SCHEMA
from curbline.sources.tables import PartitionedTable

_SCHEMA = StructType([*EVENT_SCHEMA, StructField("event_date", DateType())])


def event_history(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the event history table at ``path``."""
    return PartitionedTable(spark, path, _SCHEMA, ["event_date"])


def backfill_events(
    rides: DataFrame, history_table: PartitionedTable, days: Collection[date | str] = ()
) -> None:
    """Overwrite the event partitions for the given days, or for all days if none are given.

    The backfill is idempotent: partitions are fully replaced and UUIDs are deterministic. An
    interrupted run can be retried for all days or only the missing ones.
    """
    rides = filter_complete_rides(rides)
    dates = sorted(parse_day(day) for day in days)
    if dates:
        time_columns = ("pickup_datetime", "dropoff_datetime")
        rides = rides.filter(
            reduce(or_, [within_days(c, dates[0], dates[-1]) for c in time_columns])
        )
    events = explode_trip_events(rides)
    if dates:
        events = events.filter(utc_date("event_time").isin(dates))
    history_table.replace(
        with_uuids(events).withColumn("event_date", utc_date("event_time")),
        outdated=[f"event_date={day}" for day in dates],
    )
