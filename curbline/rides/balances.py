"""Running totals of pickups and dropoffs, citywide and per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from curbline.functions.clock import HOUR, MINUTE, period_number, period_start, utc_date
from curbline.operators.running import MINUTE_BLOCK_BITS, SUM, aggregate_preceding
from curbline.rides.events import (
    counts_by_type,
    explode_trip_events,
    filter_complete_rides,
)
from curbline.rides.windows import filter_countable_events


def count_ongoing_rides(rides: DataFrame) -> DataFrame:
    """Return the closing and peak number of ongoing rides for each minute that has events.

    Events with the same timestamp are applied together. A running total is computed within each
    minute, then offset by the cumulative total of all preceding minutes.
    """
    event_counts = (
        explode_trip_events(filter_complete_rides(rides))
        .groupBy("event_time")
        .agg(*counts_by_type())
    )
    net_change = col("pickups") - col("dropoffs")
    minute_window = Window.partitionBy("minute").orderBy("event_time")
    minute_counts = (
        event_counts.withColumn("minute", period_number("event_time", MINUTE))
        .withColumn("swing", F.sum(net_change).over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.max("swing").alias("highest_swing"),
        )
        .withColumn("change", net_change)
    )
    opening_balance = coalesce("opening", lit(0))
    return aggregate_preceding(
        minute_counts, "minute", "change", SUM, "opening", MINUTE_BLOCK_BITS
    ).select(
        timestamp_seconds(col("minute") * MINUTE).alias("minute_start"),
        "pickups",
        "dropoffs",
        (opening_balance + col("change")).alias("ongoing_trips"),
        (opening_balance + col("highest_swing")).alias("peak_ongoing"),
    )


def compute_hourly_net_flow(rides: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total that resets daily."""
    hourly_counts = (
        filter_countable_events(explode_trip_events(rides))
        .groupBy("location_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(*counts_by_type())
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )
    daily_window = Window.partitionBy("location_id", utc_date("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_counts.withColumn(
        "day_balance", F.sum("net_inflow").over(daily_window)
    )
