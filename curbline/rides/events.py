"""Convert trips to events, and serialize events to and from messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    stack,
    unix_micros,
)

from curbline.functions.clock import as_instant
from curbline.functions.event_json import event_from_json, event_to_json, parse_instant
from curbline.operators.copies import add_duplicate_index
from curbline.schemas import DROPOFF, EVENT_SCHEMA, PICKUP

_TRIP_ENDPOINTS = (
    (PICKUP, "pickup_datetime", "pulocationid"),
    (DROPOFF, "dropoff_datetime", "dolocationid"),
)


def filter_complete_rides(rides: DataFrame) -> DataFrame:
    """Keep rides that have both timestamps, so that pickup and dropoff counts match."""
    return rides.filter(
        col("pickup_datetime").isNotNull() & col("dropoff_datetime").isNotNull()
    )


def explode_trip_events(rides: DataFrame) -> DataFrame:
    """Split each ride into two rows of ``event_type``, ``event_time`` and ``location_id``."""
    endpoints = [
        (lit(event_type), as_instant(col(time_col)), col(zone_col))
        for event_type, time_col, zone_col in _TRIP_ENDPOINTS
    ]
    events = stack(
        lit(len(endpoints)), *[column for endpoint in endpoints for column in endpoint]
    )
    return rides.select(events.alias("event_type", "event_time", "location_id"))


def with_uuids(events: DataFrame) -> DataFrame:
    """Add a deterministic ``uuid`` built from each event's fields and its index among duplicates.

    The ID is unique without hashing, and is stable across reruns, file layout changes and the
    addition of other trips.
    """
    uuid = concat_ws(
        ":",
        "event_type",
        unix_micros("event_time"),
        coalesce(col("location_id").cast("string"), lit("")),
        "copy",
    )
    return (
        add_duplicate_index(events, "copy")
        .withColumn("uuid", uuid)
        .select(*EVENT_SCHEMA.names)
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Replace the event columns with a message key, JSON value and timestamp."""
    message_columns = {
        "msg_key": col("location_id").cast("string").cast("binary"),
        "msg_value": event_to_json().cast("binary"),
        "broker_time": col("event_time"),
    }
    return events.withColumns(message_columns).drop(*EVENT_SCHEMA.names)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add parsed event columns to batch or streaming messages, and cast ``msg_key`` to a string.

    No rows are dropped; fields that cannot be parsed are null.
    """
    # Use a generator to block predicate pushdown. With a plain projection, the JSON would be
    # parsed again for each field that a downstream filter references.
    parsed = messages.select("*", inline(array(event_from_json("msg_value"))))
    return parsed.withColumns(
        {
            "msg_key": make_valid_utf8(col("msg_key").cast("string")),
            "event_time": parse_instant(col("event_time")),
        }
    )


def is_trip_event() -> Column:
    """Return a predicate that checks ``event_type`` is exactly ``pickup`` or ``dropoff``."""
    return col("event_type").isin(PICKUP, DROPOFF)


def counts_by_type() -> list[Column]:
    """Return aggregate expressions for the ``pickups`` and ``dropoffs`` counts."""
    return [
        count_if(col("event_type") == event_type).alias(f"{event_type}s")
        for event_type in (PICKUP, DROPOFF)
    ]
