"""Streaming aggregations without a watermark, so late messages are never dropped.

State is keyed by zone, hour or both, so it does not grow with message volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from curbline.functions.clock import HOUR, period_of_year, period_start, utc_hour
from curbline.operators.joins import broadcast_if_small
from curbline.rides.events import counts_by_type, is_trip_event
from curbline.rides.windows import filter_countable_events
from curbline.schemas import PICKUP
from curbline.sources.tables import write_table
from curbline.streaming.sinks import StreamingTable, Sink
from curbline.trips.enrichment import attach_zone

# HyperLogLog sketches of 2**17 registers: 64 KB each, with a standard error of 0.3%.
_SKETCH_BITS = 17


def keep_ongoing_trips(events: DataFrame, sink: Sink) -> StreamingTable:
    """Maintain a single row with total pickup messages, dropoff messages and their difference."""
    ongoing_trips = col("pickups") - col("dropoffs")
    counts = events.agg(*counts_by_type()).withColumn("ongoing_trips", ongoing_trips)
    output = sink.keep_current(counts)
    totals_or_zero = [coalesce(F.sum(c), lit(0)).alias(c) for c in counts.columns]
    return StreamingTable(output.query, lambda: output.read().agg(*totals_or_zero))


def keep_zone_balances(
    events: DataFrame, zones: DataFrame, sink: Sink
) -> StreamingTable:
    """Maintain pickups, dropoffs, net vehicle inflow and latest event time per lookup zone."""
    totals = (
        events.filter(is_trip_event())
        .groupBy("location_id")
        .agg(*counts_by_type(), F.max("event_time").alias("last_event_time"))
    )
    net_inflow = (col("dropoffs") - col("pickups")).alias("net_inflow")
    balances = attach_zone(totals, zones).select(
        "location_id", "location", "pickups", "dropoffs", net_inflow, "last_event_time"
    )
    return sink.keep_current(balances)


def keep_distinct_estimates(events: DataFrame, sink: Sink) -> StreamingTable:
    """Maintain counts of messages with a UUID and approximate distinct UUIDs per arrival hour."""
    # Hash the UUID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("uuid"), _SKETCH_BITS)
    estimates = (
        events.filter(col("uuid").isNotNull())
        .groupBy(period_start("broker_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            hll_sketch_estimate(sketch).alias("distinct_events"),
        )
    )
    return sink.keep_by_period(
        estimates, ["hour_start"], period_of_year("hour_start", HOUR)
    )


def keep_surges(
    events: DataFrame, historical_rides: DataFrame, sink: Sink
) -> StreamingTable:
    """Maintain a table of the hours and zones whose share of pickups far exceeds their baseline.

    The baseline is computed from ``historical_rides`` once at startup, not once per batch.
    """
    baseline = write_table(
        usual_pickups(historical_rides), f"{sink.folder}/usual_pickups"
    )
    hourly_counts = (
        filter_countable_events(events)
        .filter(col("event_type") == PICKUP)
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "location_id")
        .agg(count("*").alias("pickups"))
    )
    keys = ["hour_start", "location_id"]
    period = period_of_year("hour_start", HOUR)
    return sink.keep_by_period(
        hourly_counts, keys, period, lambda counts: find_surges(counts, baseline)
    )


def usual_pickups(historical_rides: DataFrame) -> DataFrame:
    """Count historical pickups by hour of day and zone, as ``past_in_zone``."""
    hour = F.hour("pickup_datetime").alias("hour")
    return (
        historical_rides.filter(
            "pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL"
        )
        .groupBy(hour, col("pulocationid").alias("location_id"))
        .agg(count("*").alias("past_in_zone"))
    )


def find_surges(
    hourly_counts: DataFrame, baseline: DataFrame, factor: int = 3, min_pickups: int = 5
) -> DataFrame:
    """Return hourly zone counts above ``factor`` times what the zone's baseline share predicts.

    The share adds 1 to both its numerator and denominator, so it is nonzero without any history.
    """
    city_baseline = baseline.groupBy("hour").agg(
        F.sum("past_in_zone").alias("past_in_city")
    )
    joined = (
        hourly_counts.withColumn(
            "live_in_city", F.sum("pickups").over(Window.partitionBy("hour_start"))
        )
        .withColumn("hour", utc_hour("hour_start"))
        .join(broadcast_if_small(baseline), ["hour", "location_id"], "left")
        .join(broadcast_if_small(city_baseline), "hour", "left")
        .fillna(0, ["past_in_zone", "past_in_city"])
    )
    # Cross-multiply exact decimals, since division could round to either side of the threshold.
    numerator = col("live_in_city").cast("decimal(18)") * (col("past_in_zone") + 1)
    denominator = (col("past_in_city") + 1).cast("decimal(18)")
    expected = numerator.cast("double") / denominator.cast("double")
    return joined.filter(
        (col("pickups") >= min_pickups)
        & (col("pickups") * denominator > numerator * factor)
    ).select("hour_start", "location_id", "pickups", expected.alias("expected_pickups"))
