"""Detect live feed problems that span multiple messages: reused IDs and producer outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    timestamp_seconds,
    try_divide,
    when,
)

from curbline.functions.clock import MINUTE, period_number
from curbline.operators.running import MINUTE_BLOCK_BITS, SUM, aggregate_preceding
from curbline.rides.events import decode_messages
from curbline.schemas import EVENT_SCHEMA
from curbline.sources.tables import materialize
from curbline.trips.enrichment import attach_zone


def find_reused_ids(messages: DataFrame, min_versions: int = 3) -> DataFrame:
    """Find UUIDs with more distinct payloads than a correction would explain.

    The event table deduplicates by UUID, so it keeps only one of the events that share an ID.
    """
    versions = (
        decode_messages(messages)
        .filter(col("uuid").isNotNull())
        .groupBy(*EVENT_SCHEMA.names)
        .count()
    )
    return (
        versions.groupBy("uuid")
        .agg(
            F.sum("count").alias("message_count"),
            count("*").alias("versions"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .filter(col("versions") >= min_versions)
    )


def find_feed_gaps(
    messages: DataFrame,
    zones: DataFrame,
    min_volume_ratio: float = 0.25,
    min_expected: int = 20,
    min_minutes: int = 5,
) -> DataFrame:
    """Find intervals in which a borough sent under ``min_volume_ratio`` of its expected messages.

    Expected volume is based on the borough's overall ratio to the other boroughs rather than on
    elapsed time, so a quiet night in a small borough is not flagged as an outage. Gaps shorter
    than ``min_minutes`` are ignored, since a spike elsewhere can cause them. A gap may begin at
    the start of the log, and one still open at its end has a null ``silent_until``. Only messages
    from zones in the lookup are counted.
    """
    events = attach_zone(
        decode_messages(messages), zones, output="borough", attribute="borough"
    )
    minute = period_number("broker_time", MINUTE).alias("minute")
    counts = materialize(events.groupBy("borough", minute).count(), "borough-minutes")
    borough_window = Window.partitionBy("borough")
    ordered_window = borough_window.orderBy("minute")

    preceding_count = F.sum("count").over(ordered_window) - col("count")
    borough_total = F.sum("count").over(borough_window)
    total = counts.agg(F.sum("count")).scalar()
    timeline = aggregate_preceding(
        counts, "minute", "count", SUM, "before", MINUTE_BLOCK_BITS
    ).withColumns(
        {
            "others_before": coalesce("before", lit(0)) - preceding_count,
            "others": F.sum("count").over(Window.partitionBy("minute")) - col("count"),
            "others_total": total - borough_total,
            "ratio": try_divide(borough_total, total - borough_total),
        }
    )
    active_minutes = timeline.filter(
        col("count") >= col("others") * col("ratio") * min_volume_ratio
    )
    # Add a sentinel row per borough one minute after the log ends to close any trailing gap.
    first_minute, last_minute = (
        counts.agg(agg_fn("minute")).scalar() for agg_fn in (F.min, F.max)
    )
    sentinels = timeline.select(
        "borough", "ratio", col("others_total").alias("others_before")
    )
    sentinels = sentinels.distinct().withColumn("minute", last_minute + 1)
    active_minutes = active_minutes.unionByName(sentinels, allowMissingColumns=True)
    others_before_gap = lag(col("others_before") + col("others"), 1, 0).over(
        ordered_window
    )
    expected = (col("others_before") - others_before_gap) * col("ratio")
    gap_start = coalesce(lag("minute").over(ordered_window) + 1, first_minute)
    gap_end = when(col("count").isNotNull(), col("minute"))
    return (
        active_minutes.withColumns({"start": gap_start, "expected_messages": expected})
        .filter(col("expected_messages") >= min_expected)
        .filter(col("minute") - col("start") >= min_minutes)
        .select(
            "borough",
            timestamp_seconds(col("start") * MINUTE).alias("silent_from"),
            timestamp_seconds(gap_end * MINUTE).alias("silent_until"),
            "expected_messages",
        )
    )
