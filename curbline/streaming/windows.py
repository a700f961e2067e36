"""Streaming sliding-window counts. When a window closes, it is emitted and its state is evicted.

Spark emits a window one batch after the batch that advanced the watermark past its end. If that
next batch has input, its events still count toward the window, however late they are. An emitted
window is never updated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from curbline.functions.clock import add_days
from curbline.rides import windows
from curbline.rides.events import counts_by_type, is_trip_event
from curbline.streaming.sinks import StreamingTable, Sink

# Watermark delay: a window closes once the latest counted event is this far past its end.
ALLOWED_LATENESS = "5 minutes"

# Spark's watermark starts at the Unix epoch, which would make pre-1970 events late. Event times are
# shifted forward exactly 2,000 years, so query progress reports a 2024 watermark as 4024.
_DAYS_AHEAD = 730_485


def count_closed_windows(
    events: DataFrame, zones: DataFrame, watermark_delay: str = ALLOWED_LATENESS
) -> DataFrame:
    """Return a stream of event counts per closed window, zone and event type.

    Events whose zone is missing from the lookup produce no rows but still advance the watermark.
    """
    keys = ["location_id", "event_type"]
    event_count = count("*").alias("event_count")
    counts = _aggregate_closed_windows(
        windows.filter_countable_events(events), keys, [event_count], watermark_delay
    )
    return windows.attach_zone_labels(counts, zones)


def keep_zone_counts(events: DataFrame, zones: DataFrame, sink: Sink) -> StreamingTable:
    """Append the counts per zone and event type for each closed window."""
    return sink.append(count_closed_windows(events, zones))


def keep_window_winners(
    events: DataFrame, zones: DataFrame, sink: Sink
) -> StreamingTable:
    """Append the busiest pickup zone and dropoff zone for each window as it closes.

    All zones of a window are emitted in the same batch, so ranking them needs no additional state.
    """
    counts = count_closed_windows(events, zones)
    return sink.append_closed(
        counts, lambda closed_counts, _: windows.get_busiest_per_window(closed_counts)
    )


def keep_announcements(
    events: DataFrame, zones: DataFrame, sink: Sink
) -> StreamingTable:
    """Append the busiest pickup zone and dropoff zone across the windows closed by each delivery.

    A delivery is a non-empty input batch. Numbering starts at 1 and continues across restarts.
    """

    def build_announcements(
        closed_counts: DataFrame, delivery_number: int
    ) -> DataFrame:
        return windows.get_busiest_per_group(closed_counts, ["event_type"]).select(
            lit(delivery_number).alias("delivery"),
            "event_type",
            "window_start",
            "window_end",
            "location",
            "event_count",
        )

    return sink.append_closed(count_closed_windows(events, zones), build_announcements)


def keep_city_counts(
    events: DataFrame, sink: Sink, watermark_delay: str = ALLOWED_LATENESS
) -> StreamingTable:
    """Append citywide pickup and dropoff counts for each closed window, regardless of zone."""
    trip_events = events.filter(is_trip_event())
    return sink.append(
        _aggregate_closed_windows(trip_events, [], counts_by_type(), watermark_delay)
    )


def _aggregate_closed_windows(
    events: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    watermark_delay: str,
) -> DataFrame:
    """Aggregate a stream by sliding window and ``keys``, emitting each window when it closes."""
    unshifted_bounds = {
        name: add_days(name, -_DAYS_AHEAD) for name in ("window_start", "window_end")
    }
    return (
        events.withColumn("event_time", add_days("event_time", _DAYS_AHEAD))
        .withWatermark("event_time", watermark_delay)
        .groupBy(windows.sliding_window(), *keys)
        .agg(*aggregates)
        .select(*windows.window_bounds(), "*")
        .withColumns(unshifted_bounds)
        .drop("window")
    )
