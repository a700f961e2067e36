"""Streaming query supervision and per-batch health metrics."""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curbline.sources.tables import (
    AppendTally,
    PartitionedTable,
    create_local_dataframe,
)
from curbline.sources.topics import Topic
from curbline.streaming.sinks import StreamingTable

log = logging.getLogger(__name__)

_POLL_SECONDS = 5
_ARRIVALS = "arrivals"

_HEALTH = StructType(
    [
        StructField("output", StringType()),
        StructField("batch_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("duration_seconds", DoubleType()),
        StructField("input_rows", LongType()),
        # Consumer lag: messages in the topic that this output has not read yet.
        StructField("backlog_rows", LongType()),
        # Latency from the batch's latest message timestamp to the end of the batch.
        StructField("delay_seconds", DoubleType()),
        StructField("state_rows", LongType()),
        StructField("state_bytes", LongType()),
        # Partial aggregates (per window, zone and event type) dropped by the watermark.
        StructField("late_rows_dropped", LongType()),
    ]
)
_HOUR = "epoch_hour"
_STORED_HEALTH = StructType([*_HEALTH, StructField(_HOUR, LongType())])


def supervise(
    outputs: Iterable[StreamingTable], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``on_poll`` is called every few seconds, and once more after the queries finish or fail.
    """
    queries = [output.query for output in outputs]
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            if not active_queries:
                return
            if not active_queries[0].awaitTermination(_POLL_SECONDS):
                on_poll()
    finally:
        for query in queries:
            query.stop()
        on_poll()


def report_late_rows(output: StreamingTable) -> int:
    """Await termination, then log and return the number of partial aggregates dropped as late."""
    dropped, last_batch_id = 0, -1

    # Spark only retains progress for recent batches, so accumulate while the query runs.
    def accumulate_late_rows() -> None:
        nonlocal dropped, last_batch_id
        for progress in _batches_after(output.query, last_batch_id):
            dropped, last_batch_id = (
                dropped + _count_late_rows(progress),
                progress.batchId,
            )

    supervise([output], accumulate_late_rows)
    level = logging.WARNING if dropped else logging.INFO
    log.log(
        level, "Dropped %d partial counts whose windows had already closed.", dropped
    )
    return dropped


def observe_arrivals(messages: DataFrame) -> DataFrame:
    """Observe each batch's latest broker timestamp, which ``HealthLog`` uses to compute latency."""
    return messages.observe(
        _ARRIVALS, unix_millis(F.max("broker_time")).alias("newest_ms")
    )


class HealthLog:
    """Writes one row of health metrics per batch for each output that consumes ``topic``.

    The table is partitioned by hour, and partitions are compacted as small files accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, topic: Topic) -> None:
        self._table = PartitionedTable(
            spark, path, _STORED_HEALTH, [_HOUR], _to_single_partition
        )
        self._topic, self._appends = topic, AppendTally()
        self._table.recover()
        totals = (
            self.read().groupBy("output").agg(F.max("batch_id"), F.sum("input_rows"))
        )
        self._recorded = {
            output: (batch_id, rows) for output, batch_id, rows in totals.collect()
        }

    def read(self) -> DataFrame:
        """Return all recorded batch metrics."""
        return self._table.read().drop(_HOUR)

    def record(self, outputs: Mapping[str, StreamingTable]) -> None:
        """Append metrics for the batches completed since the last call."""
        completed_batches = []
        for name, output in outputs.items():
            last_batch_id, consumed_rows = self._recorded.get(name, (-1, 0))
            for progress in _batches_after(output.query, last_batch_id):
                consumed_rows += progress.numInputRows
                self._recorded[name] = (progress.batchId, consumed_rows)
                completed_batches.append((name, progress, consumed_rows))
        if completed_batches:
            get_backlog = self._topic.backlog_meter()
            rows = [
                _build_health_row(
                    name, progress, get_backlog(progress.sources[0], consumed_rows)
                )
                for name, progress, consumed_rows in completed_batches
            ]
            self._table.append(
                create_local_dataframe(self._table.spark, rows, _STORED_HEALTH)
            )
            if to_compact := self._appends.due_after(
                {f"{_HOUR}={hour}" for *_, hour in rows}
            ):
                self._table.compact(to_compact)


def _to_single_partition(rows: DataFrame) -> DataFrame:
    return rows.coalesce(1)


def _batches_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    # Idle queries also report progress, using the ID of the next batch.
    return [
        p
        for p in query.recentProgress
        if p.batchId > batch_id and "addBatch" in p.durationMs
    ]


def _build_health_row(
    name: str, progress: StreamingQueryProgress, backlog_rows: int
) -> tuple:
    started_at = datetime.fromisoformat(progress.timestamp)
    duration_seconds = progress.durationMs["triggerExecution"] / 1000
    arrivals = progress.observedMetrics.get(_ARRIVALS)
    delay_seconds = None
    if arrivals and arrivals["newest_ms"] is not None:
        delay_seconds = (
            started_at.timestamp() + duration_seconds - arrivals["newest_ms"] / 1000
        )
    return (
        name,
        progress.batchId,
        started_at,
        duration_seconds,
        progress.numInputRows,
        backlog_rows,
        delay_seconds,
        sum(state.numRowsTotal for state in progress.stateOperators),
        sum(state.memoryUsedBytes for state in progress.stateOperators),
        _count_late_rows(progress),
        int(started_at.timestamp() // 3600),
    )


def _count_late_rows(progress: StreamingQueryProgress) -> int:
    return sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
