"""Reconciliation of published streaming window counts against the event table."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from curbline.functions.clock import HOUR, MINUTE, period_start
from curbline.operators.joins import broadcast_if_small
from curbline.quality.rules import ReconciliationError
from curbline.rides.windows import (
    filter_countable_events,
    sliding_window,
    window_bounds,
)
from curbline.sources.tables import cached, materialize
from curbline.streaming.windows import ALLOWED_LATENESS
from curbline.trips.enrichment import attach_zone

_GROUP_KEYS = ("window_start", "window_end", "location_id", "event_type")
_CAUSE_COLUMNS = ("late_messages", "no_uuid_messages", "superseded_messages")
_COUNT_COLUMNS = ("live_count", "settled_count", *_CAUSE_COLUMNS)


def reconcile_counts(
    published_counts: DataFrame,
    latest_events: DataFrame,
    delivered_messages: DataFrame,
    zones: DataFrame,
    watermark_delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Report the closed windows, zones and event types with late, null-UUID or superseded messages.

    ``published_counts`` holds the stored window counts and ``latest_events`` is the event table.
    ``delivered_messages`` holds all decoded messages, each with the increasing sequence number of
    its input batch in ``delivery``. Raises ``ReconciliationError`` unless the three causes account
    for every difference between the published counts and the event table.
    """
    has_uuid = col("uuid").isNotNull().alias("has_uuid")
    latest_positions = latest_events.select(_position(), lit(True).alias("won"))
    messages = filter_countable_events(delivered_messages).select(
        "*", has_uuid, _position()
    )
    cause_counts = _aggregate_per_minute(
        messages.join(latest_positions, "position", "left"),
        ["delivery"],
        newest_time=F.max("event_time"),
        messages=count("*"),
        no_uuid_messages=count_if(~col("has_uuid")),
        superseded_messages=count_if("has_uuid") - count("won"),
    )
    event_counts = _aggregate_per_minute(
        filter_countable_events(latest_events), [], settled_count=count("*")
    )
    live, settled, late, missing_uuid, superseded = map(col, _COUNT_COLUMNS)
    is_late = col("window_end") <= col("closed_until")
    is_unexplained = settled != live + late - missing_uuid - superseded
    observation = Observation()
    unexplained_metric = count_if(is_unexplained).alias("unexplained")
    # Both the watermarks and the windows use these counts, so cache them to decode messages once.
    with cached(cause_counts):
        watermarks = materialize(
            _compute_delivery_watermarks(cause_counts, watermark_delay),
            "delivery-clocks",
        )
        minute_counts = cause_counts.join(broadcast_if_small(watermarks), "delivery")
        window_counts = (
            _expand_to_windows(
                minute_counts.unionByName(event_counts, allowMissingColumns=True)
            )
            .withColumn("late_messages", when(is_late, col("messages")))
            .unionByName(
                published_counts.withColumnRenamed("event_count", "live_count"), True
            )
            .groupBy(*_GROUP_KEYS)
            .agg(
                *[coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
            )
            .filter(col("window_end") <= watermarks.agg(F.max("closes_until")).scalar())
        )
        discrepancies = attach_zone(window_counts, zones).filter(
            (greatest(*_CAUSE_COLUMNS) > 0) | (live != settled)
        )
        observed_df = discrepancies.drop("window_end", "location").observe(
            observation, unexplained_metric
        )
        report = materialize(observed_df, "reconciliation")
    if unexplained_count := observation.get["unexplained"]:
        raise ReconciliationError(
            f"{unexplained_count} window counts differ for no known reason."
        )
    return report


def _position() -> Column:
    """Return a (partition, offset) join key, as a struct so that null partitions compare equal."""
    return struct("msg_partition", "msg_offset").alias("position")


def _compute_delivery_watermarks(
    minute_counts: DataFrame, watermark_delay: str
) -> DataFrame:
    """Compute each delivery's own watermark and the highest watermark of earlier deliveries."""
    preceding_deliveries = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.max("newest_time") - F.expr(f"INTERVAL {watermark_delay}")
    return (
        minute_counts.groupBy("delivery")
        .agg(watermark.alias("closes_until"))
        .withColumn("closed_until", F.max("closes_until").over(preceding_deliveries))
    )


def _aggregate_per_minute(
    events: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by minute, zone, event type and ``keys``; ``event_time`` holds the minute start."""
    minute = period_start("event_time", MINUTE).alias("event_time")
    grouped = events.groupBy(minute, "location_id", "event_type", *keys)
    return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def _expand_to_windows(minute_counts: DataFrame) -> DataFrame:
    """Expand per-minute counts to one row for each sliding window that contains the minute.

    Repartition by zone and hour first, so the expanded rows are partially aggregated before the
    next shuffle.
    """
    return (
        minute_counts.repartition("location_id", period_start("event_time", HOUR))
        .withColumn("window", sliding_window())
        .select(*window_bounds(), *minute_counts.columns)
    )
