"""Ingest the message stream into raw, validated or deduplicated landing tables.

Jobs in this module and its sibling modules take the output of ``decode_messages``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from curbline.functions.clock import MINUTE, period_of_year
from curbline.functions.event_json import is_json_object
from curbline.operators.joins import broadcast_if_small
from curbline.schemas import EVENT_SCHEMA
from curbline.sources.tables import AppendTally, PartitionedTable, cached
from curbline.streaming.sinks import StreamingTable, Sink

LANDED_COLUMNS = ("msg_offset", "msg_key", "broker_time", *EVENT_SCHEMA.names)

_DISTINCT_EVENT = StructType([*EVENT_SCHEMA, StructField("event_period", LongType())])


def land_events(events: DataFrame, sink: Sink) -> StreamingTable:
    """Append one row per message, including corrupt messages."""
    return sink.append(events.select(*LANDED_COLUMNS))


def land_with_quarantine(events: DataFrame, sink: Sink) -> dict[str, StreamingTable]:
    """Route each message to ``accepted``, or to ``rejected`` with its raw payload and a reason."""
    is_invalid = col("uuid").isNull() | col("event_type").isNull()

    def select_accepted(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(~is_invalid).select(*LANDED_COLUMNS)

    def select_rejected(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_invalid).select(
            "msg_offset",
            _rejection_reason().alias("reason"),
            "broker_time",
            octet_length("msg_value").alias("value_bytes"),
            "msg_key",
            "msg_value",
        )

    rejected_payload = when(is_invalid, col("msg_value")).alias("msg_value")
    projected_df = events.select(*LANDED_COLUMNS, rejected_payload)
    return sink.fan_out(
        projected_df, {"accepted": select_accepted, "rejected": select_rejected}
    )


def land_distinct_events(
    events: DataFrame, sink: Sink, period_seconds: int = 10 * MINUTE
) -> StreamingTable:
    """Append events with a non-null uuid, dropping exact duplicates however late they arrive.

    Events are deduplicated against the table itself, which avoids unbounded streaming state.
    Duplicates share an event time and therefore a partition, so each micro-batch reads only the
    periods it contains. ``period_seconds`` cannot be changed for an existing table.
    """
    table = PartitionedTable(
        events.sparkSession, sink.table, _DISTINCT_EVENT, ["event_period"]
    )
    # Joining on a struct makes the comparison null-safe.
    join_key = struct(*_DISTINCT_EVENT.names).alias("event")
    append_counter = AppendTally()

    def append_new_events(batch_df: DataFrame, _: int) -> None:
        table.recover()
        with cached(batch_df.distinct()) as incoming_df:
            target_partitions = table.partitions_of(incoming_df)
            candidates = incoming_df.select(join_key)
            stored_df = table.read_only(target_partitions).select(join_key)
            duplicates = stored_df.join(
                broadcast_if_small(candidates), "event", "left_semi"
            )
            new_events = candidates.join(duplicates, "event", "left_anti").select(
                "event.*"
            )
            table.sized_for(incoming_df, target_partitions).append(new_events)
        table.compact(append_counter.due_after(target_partitions))

    period = period_of_year("event_time", period_seconds).alias("event_period")
    valid_df = events.filter(col("uuid").isNotNull()).select(
        *EVENT_SCHEMA.names, period
    )
    query = sink.for_each_batch(valid_df, append_new_events)
    return StreamingTable(query, lambda: table.read().select(*EVENT_SCHEMA.names))


def _rejection_reason() -> Column:
    return (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(~is_json_object("msg_value"), "not_json_object")
        .when(col("uuid").isNull(), "no_uuid")
        .otherwise("no_event_type")
    )
