"""Message topics backed by Kafka or by a directory of Parquet files.

Both produce rows with ``schemas.MESSAGE_SCHEMA``, so jobs can use them interchangeably.
"""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.streaming.listener import SourceProgress

from curbline.schemas import MESSAGE_SCHEMA
from curbline.session import copy_session
from curbline.sources import files
from curbline.sources.tables import read_tree, stream_tree, temporary_table

# Computes consumer lag, in messages, from the source progress and the consumed message count.
BacklogMeter = Callable[[SourceProgress, int], int]

# Only the DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Topic(Protocol):
    """An ordered log of keyed messages."""

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages with columns ``slice``, ``msg_key``, ``msg_value`` and ``broker_time``.

        A message becomes visible to consumers only after all earlier slices are published.
        """

    def backlog_meter(self) -> BacklogMeter:
        """Return a function that measures consumer lag against the current end of the log."""


@dataclass
class FolderTopic:
    """A topic stored as Parquet files under ``path``. Concurrent publishers are not supported.

    ``files_per_batch`` caps the number of files read per micro-batch and is unlimited by default.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    _counted_files: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _length: int = field(default=0, init=False, repr=False, compare=False)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return read_tree(self.spark, self.path, MESSAGE_SCHEMA)

    def stream(self) -> DataFrame:
        return stream_tree(self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def publish(self, messages: DataFrame) -> None:
        # Stage all slices in one job; the underscore prefix hides the directory from readers.
        # File streams order by modification time, so the files are then published in log order.
        first_offset = self._next_offset()
        offset = monotonically_increasing_id() + first_offset
        position_columns = {"msg_offset": offset, "msg_partition": lit(0)}
        log_df = (
            _sort_in_log_order(messages)
            .withColumns(position_columns)
            .select(*MESSAGE_SCHEMA.names)
        )
        with files.scratch_folder(
            self.spark, f"{self.path}/_publishing"
        ) as staging_dir:
            log_df.write.mode("append").parquet(staging_dir)
            part_files = [
                n
                for n in files.list_names(self.spark, staging_dir)
                if n.startswith("part-")
            ]
            part_files.sort(key=lambda name: (int(name.split("-")[1]), name))
            mtime_ms = 0
            for index, part_file in enumerate(part_files):
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                target = f"{self.path}/{first_offset:020d}-{index:08d}-{part_file}"
                files.publish_file(
                    self.spark, f"{staging_dir}/{part_file}", target, mtime_ms
                )

    def backlog_meter(self) -> BacklogMeter:
        # Published files are immutable, so only new files need to be counted.
        if new_files := set(self.read().inputFiles()) - self._counted_files:
            paths = map(files.literal_path, new_files)
            self._length += (
                self._counting_session.read.schema(MESSAGE_SCHEMA)
                .parquet(*paths)
                .count()
            )
            self._counted_files |= new_files
        message_count = self._length
        return lambda _, consumed: max(message_count - consumed, 0)

    @cached_property
    def _counting_session(self) -> SparkSession:
        return copy_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)

    def _next_offset(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        return self.read().agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka``; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).option(
            "subscribe", self.name
        )
        # Messages are keyed by zone, so a hot zone's partition must be split across tasks.
        num_cores = self.spark.sparkContext.defaultParallelism
        reader = reader.options(startingOffsets="earliest", minPartitions=num_cores)
        records = reader.options(**self._connection()).load()
        return records.select(
            col("offset").alias("msg_offset"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("broker_time"),
            col("partition").alias("msg_partition"),
        )

    def publish(self, messages: DataFrame) -> None:
        # Tasks send concurrently, so preserving slice order takes one job per slice. The staged
        # data is sorted by slice, which lets each job skip the row groups of other slices.
        with temporary_table(
            _sort_in_log_order(messages), "outgoing-messages"
        ) as staged_df:
            records = staged_df.withColumnsRenamed(
                {"msg_key": "key", "msg_value": "value"}
            )
            for (slice_id,) in sorted(staged_df.select("slice").distinct().collect()):
                writer = (
                    records.filter(col("slice") == slice_id)
                    .select("key", "value")
                    .write
                )
                writer = writer.options(topic=self.name, **self._connection())
                writer.format(self.connector).mode("append").save()

    def backlog_meter(self) -> BacklogMeter:
        def compute_lag(progress: SourceProgress, _: int) -> int:
            offsets = json.loads(progress.json)
            latest_offsets = offsets["latestOffset"][self.name]
            end_offsets = offsets["endOffset"][self.name]
            return max(sum(latest_offsets.values()) - sum(end_offsets.values()), 0)

        return compute_lag

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def _sort_in_log_order(messages: DataFrame) -> DataFrame:
    """Sort by slice and broker time, breaking ties by value so a hot timestamp can span tasks."""
    return messages.orderBy("slice", "broker_time", "msg_value")
