"""Measure the lateness of out-of-order events to help choose a watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
)

from curbline.operators.running import MAX, aggregate_preceding
from curbline.rides.events import decode_messages
from curbline.sources.tables import materialize

# Offsets are unique 64-bit integers. Regardless of their distribution, each block at either level
# has at most 2**22 rows, and at most 2**20 blocks remain at the top level.
_OFFSET_BLOCK_BITS = (22, 22)
_MICROS_PER_MINUTE = 60_000_000


def compute_late_event_rates(
    messages: DataFrame, allowed_minutes: Sequence[int] = (0, 1, 5, 15, 60)
) -> DataFrame:
    """Compute the count and fraction of events that exceed each allowed lateness.

    Lateness is measured against the maximum event time at any earlier offset.
    """
    event_times = decode_messages(messages).select(
        "msg_offset", unix_micros("event_time").alias("at")
    )
    # The running maximum reads its input twice, so materialize it to avoid reparsing the messages.
    events = materialize(event_times, "event-times").filter(col("at").isNotNull())
    running_max_df = aggregate_preceding(
        events, "msg_offset", "at", MAX, "newest", _OFFSET_BLOCK_BITS
    )
    lateness = col("newest") - col("at")
    count_exprs = [
        struct(
            lit(minutes).alias("allowed_minutes"),
            count("*").alias("event_count"),
            count_if(lateness > minutes * _MICROS_PER_MINUTE).alias("late_events"),
        )
        for minutes in allowed_minutes
    ]
    return (
        running_max_df.agg(array(*count_exprs).alias("tallies"))
        .select(inline("tallies"))
        .withColumn("late_fraction", try_divide("late_events", "event_count"))
    )
