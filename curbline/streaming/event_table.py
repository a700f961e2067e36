"""Upsert the message stream into a table that holds the latest version of each event.

An event always stays in the arrival period in which its uuid was first seen. That period is kept
in the stream's keyed state, so a merge reads only the partitions that can contain its uuids and
its cost does not grow with the table.
"""

import logging
import time
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curbline.functions.clock import MINUTE, period_number
from curbline.operators.joins import broadcast_if_small
from curbline.operators.ranking import first_per_group
from curbline.schemas import EVENT_SCHEMA
from curbline.sources import files
from curbline.sources.tables import (
    AppendTally,
    PartitionedTable,
    cached,
    is_write_complete,
    encode_partition_value,
    create_local_dataframe,
    temporary_table,
    write_table,
)
from curbline.streaming.sinks import StreamingTable, Sink

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Maximum number of retries for a failed merge before the query fails.
WRITE_RETRIES = 6

_ROW_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("msg_key", StringType()),
        StructField("broker_time", TimestampType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
    ]
)
_PARTITION_SCHEMA = StructType(
    [
        StructField("arrival_period", LongType()),
        StructField("message_key", StringType()),
    ]
)
_CONTENT_COLUMNS = ("event_type", "event_time", "location_id")
# Among messages with the same uuid, the one that sorts highest on these columns is the latest.
_VERSION_COLUMNS = ("broker_time", "msg_partition", "msg_offset")


@dataclass(frozen=True)
class Layout:
    """Event table partitioning: by arrival period, then optionally by message key.

    Periods are based on micro-batch processing time. Updating one row rewrites its partition, so
    use shorter periods for high-volume feeds. Low-volume feeds can disable ``by_key`` to write one
    file per batch instead of one per zone. The layout of an existing table cannot be changed.
    """

    period_seconds: int = 5 * MINUTE
    by_key: bool = True


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class EventTable:
    """A Parquet table with one row per uuid, optionally registered in the catalog as ``name``.

    New rows are appended, and only partitions with superseded rows are rewritten. These are usually
    recent, since most resends arrive soon after the original. Do not merge externally into a table
    maintained by a stream: the stream's state would not know which partitions hold those rows.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    layout: Layout = DEFAULT_LAYOUT

    def read(self) -> DataFrame:
        """Return each event with the key, timestamp and offset of its latest message."""
        return self._table.read().select(*_ROW_SCHEMA.names)

    def open(self) -> None:
        """Prepare for writes: recover any interrupted merge and register the table if named."""
        self._table.recover()
        if self.name:
            self._table.register(self.name)

    def merge(
        self, events: DataFrame, on_changes: Callable[[DataFrame], object] | None = None
    ) -> set[str]:
        """Upsert events by uuid, keeping the latest version. This operation is idempotent.

        Rows from ``track_latest_versions`` identify their target partitions. Untracked events, as
        in a one-off load, require a full table scan. ``on_changes`` is called before writing, with
        the output of ``classify_changes``. Returns the partitions of the incoming rows.
        """
        table = self._table
        is_tracked = "key_changed" in events.columns
        table.recover()
        if not is_tracked:
            period = period_number("broker_time", self.layout.period_seconds)
            events = _get_latest_messages(events).withColumn("arrival_period", period)
        events = events.withColumn(
            "message_key", encode_partition_value(col("msg_key"))
        )
        with cached(events, compress=False) as incoming_df:
            if is_tracked:
                target_partitions, stored_df = self._around(incoming_df)
            else:
                target_partitions, stored_df = (
                    table.partitions_of(incoming_df),
                    table.read(),
                )
            projected_df = stored_df.drop(
                "msg_key", *(() if on_changes else _CONTENT_COLUMNS)
            )
            writer = table.sized_for(incoming_df, target_partitions)
            with _snapshot_stored_rows(
                projected_df, incoming_df.select("uuid")
            ) as matched_df:
                if on_changes:
                    on_changes(classify_changes(incoming_df, matched_df))
                upserts = _join_with_stored(incoming_df, matched_df).filter(
                    _supersedes()
                )
                self._remove(
                    upserts.filter(col("stored").isNotNull()).select("stored.*")
                )
                writer.append(upserts.select("arrived.*"))
        if self.name:
            table.announce(self.name, target_partitions)
        return target_partitions

    def compact(self, partitions: Collection[str]) -> None:
        """Compact the small files that merges have appended to the given partitions."""
        self._table.compact(partitions)
        if self.name and partitions:
            self._table.announce(self.name, ())

    @property
    def _table(self) -> PartitionedTable:
        schema = StructType([*_ROW_SCHEMA, *_PARTITION_SCHEMA])
        partition_columns = (
            _PARTITION_SCHEMA.names
            if self.layout.by_key
            else _PARTITION_SCHEMA.names[:1]
        )
        return PartitionedTable(self.spark, self.path, schema, partition_columns)

    def _around(self, incoming_df: DataFrame) -> tuple[set[str], DataFrame]:
        """Return the target partitions of tracked rows and the stored rows they may supersede.

        Reads the target partitions, plus the entire arrival period of any uuid whose key changed.
        """
        table = self._table
        partitions_df = incoming_df.groupBy(*table.partition_by).agg(
            bool_or("key_changed").alias("moved")
        )
        partition_rows = partitions_df.select(
            table.partition_name(), "arrival_period", "moved"
        ).collect()
        partitions = {name for name, _, _ in partition_rows}
        periods = {
            f"arrival_period={period}"
            for _, period, key_changed in partition_rows
            if key_changed
        }
        return partitions, table.read_only(partitions | periods)

    def _remove(self, stored_df: DataFrame) -> None:
        """Delete the given rows by rewriting their partitions."""
        table = self._table
        # Caching gives the keys a known size, so a small set is broadcast to avoid a shuffle.
        with cached(stored_df.select("uuid", *table.partition_by)) as delete_keys:
            if affected_partitions := table.partitions_of(delete_keys):
                uuids = broadcast_if_small(delete_keys.select("uuid"))
                remaining_df = table.read_only(affected_partitions).join(
                    uuids, "uuid", "anti"
                )
                table.rewrite(remaining_df, affected_partitions, arrange_first=True)


def track_latest_versions(
    events: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each uuid's latest message, first ``arrival_period`` and ``key_changed`` flag.

    In update mode, each micro-batch emits only its own uuids. The state holds one fixed-size row
    per uuid regardless of resends, and hot uuids are partially aggregated before the shuffle.
    """
    current_period = period_number(current_timestamp(), layout.period_seconds)
    key_hash = xxhash64("msg_key")
    return (
        events.filter(col("uuid").isNotNull())
        .withColumn("arrival_period", current_period)
        .groupBy("uuid")
        .agg(
            F.max(struct(*_VERSION_COLUMNS, *_CONTENT_COLUMNS, "msg_key")).alias(
                "winner"
            ),
            F.min("arrival_period").alias("arrival_period"),
            (F.min(key_hash) != F.max(key_hash)).alias("key_changed"),
        )
        .select("uuid", "winner.*", "arrival_period", "key_changed")
    )


def classify_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a change record for each incoming uuid, with its latest and previous values.

    ``change_type`` is ``insert`` for a new uuid, ``update`` if the event's content changes, and
    ``resend`` otherwise.
    """

    def get_latest_value(column: str) -> Column:
        incoming_value = col(f"arrived.{column}")
        stored_value = col(f"stored.{column}")
        return when(_supersedes(), incoming_value).otherwise(stored_value).alias(column)

    content_changed = _struct_of_fields(
        "arrived", _CONTENT_COLUMNS
    ) != _struct_of_fields("stored", _CONTENT_COLUMNS)
    change_type = when(col("stored").isNull(), "insert").when(
        _supersedes() & content_changed, "update"
    )
    return _join_with_stored(incoming_df, stored_df).select(
        "uuid",
        change_type.otherwise("resend").alias("change_type"),
        *[get_latest_value(column) for column in ("msg_offset", *_CONTENT_COLUMNS)],
        col("stored.msg_offset").alias("previous_offset"),
        col("stored.location_id").alias("previous_location_id"),
    )


def maintain_event_table(
    events: DataFrame,
    sink: Sink,
    name: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> StreamingTable:
    """Upsert each micro-batch of events into the sink's event table."""
    table = EventTable(events.sparkSession, sink.table, name, layout)
    return StreamingTable(
        _start_upsert_stream(events, table, sink, lambda _: None), table.read
    )


def keep_change_feed(
    events: DataFrame, table: EventTable, sink: Sink
) -> StreamingTable:
    """Upsert each micro-batch into ``table`` and append its change records to the sink's table.

    The ``delivery`` column holds the batch number, starting at 1 and continuing across restarts.
    """

    def add_delivery_number(changes: DataFrame, batch_id: int) -> DataFrame:
        return changes.select(lit(batch_id + 1).alias("delivery"), "*")

    def write_changes(batch_id: int, changes: DataFrame) -> None:
        # Write only once: a batch retried after its merge would classify every row as a resend.
        if not is_write_complete(table.spark, sink.batch_folder(batch_id)):
            write_table(
                add_delivery_number(changes, batch_id), sink.batch_folder(batch_id)
            )

    query = _start_upsert_stream(
        events, table, sink, lambda batch_id: partial(write_changes, batch_id)
    )
    empty_df = create_local_dataframe(table.spark, [], _ROW_SCHEMA)
    return sink.live_table(
        query, add_delivery_number(classify_changes(empty_df, empty_df), 0)
    )


def with_retries(
    write: Callable[[], Result],
    max_retries: int = WRITE_RETRIES,
    first_pause: float = 0.5,
) -> Result:
    """Run an idempotent write, retrying failures with exponential backoff."""
    for attempt in range(max_retries):
        try:
            return write()
        except (OSError, Py4JJavaError, PySparkException):
            log.warning(
                "Write failed; retry %d of %d.", attempt + 1, max_retries, exc_info=True
            )
            time.sleep(first_pause * 2**attempt)
    return write()


def _start_upsert_stream(
    events: DataFrame,
    table: EventTable,
    sink: Sink,
    callback_factory: Callable[[int], Callable | None],
) -> StreamingQuery:
    """Start the upsert query. ``callback_factory`` returns each batch's ``on_changes`` callback."""
    append_counter = AppendTally()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions_to_compact = append_counter.due_after(
            with_retries(lambda: table.merge(batch_df, callback_factory(batch_id)))
        )
        with_retries(lambda: table.compact(partitions_to_compact))

    table.open()
    if not files.exists(table.spark, sink.checkpoint) and not table.read().isEmpty():
        raise ValueError(
            f"{table.path} holds events, but {sink.checkpoint} is not there."
        )
    with sink.state_settings(table.spark, "rocksdb", is_large=True):
        return sink.for_each_batch(
            track_latest_versions(events, table.layout), upsert_batch, "update"
        )


def _get_latest_messages(events: DataFrame) -> DataFrame:
    """Return the latest message for each non-null uuid."""
    valid_df = events.filter(col("uuid").isNotNull()).select(*_ROW_SCHEMA.names)
    return first_per_group(
        valid_df, ["uuid"], [desc(column) for column in _VERSION_COLUMNS]
    )


def _snapshot_stored_rows(
    stored_df: DataFrame, uuids: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Snapshot the stored rows matching ``uuids`` so they stay readable during a table rewrite.

    For a small batch this takes one scan and does not shuffle the table. The snapshot is read
    several times, so it is rebalanced to size its files by data volume, not by scan task count.
    """
    if not stored_df.inputFiles():
        return nullcontext(
            create_local_dataframe(stored_df.sparkSession, [], stored_df.schema)
        )
    matched_df = stored_df.join(broadcast_if_small(uuids), "uuid", "left_semi")
    return temporary_table(matched_df.hint("rebalance"), "known-events")


def _join_with_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Left join on uuid, returning the rows as structs ``arrived`` and ``stored`` (nullable)."""
    lookup_df = broadcast_if_small(
        stored_df.select("uuid", struct("*").alias("stored"))
    )
    return incoming_df.select("uuid", struct("*").alias("arrived")).join(
        lookup_df, "uuid", "left"
    )


def _struct_of_fields(struct_name: str, columns: tuple[str, ...]) -> Column:
    return struct(*[f"{struct_name}.{column}" for column in columns])


def _supersedes() -> Column:
    """Return a condition that is true if the incoming row is new or newer than the stored row."""
    return col("stored").isNull() | (
        _struct_of_fields("arrived", _VERSION_COLUMNS)
        > _struct_of_fields("stored", _VERSION_COLUMNS)
    )
