"""Checkpointed Parquet sinks that let streaming queries resume after a shutdown or failure."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.session import scoped_settings
from curbline.sources import files
from curbline.sources.tables import (
    PartitionedTable,
    cached,
    is_write_complete,
    read_table,
    create_local_dataframe,
    write_table,
)

Trigger = Mapping[str, str | bool]

# Process all available input, then stop.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_STATE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_CHECKPOINTING = (
    f"{_STATE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)
# State store providers: executor memory (heap) or executor local disk (RocksDB).
STATE_STORES = {
    "heap": {
        f"{_STATE_CONF_PREFIX}.providerClass": f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider"
    },
    "rocksdb": {
        f"{_STATE_CONF_PREFIX}.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
        _CHANGELOG_CHECKPOINTING: "true",
    },
}

_MIN_STATE_PARTITIONS = 8
_BATCH_PREFIX = "batch_id="


def processing_time_trigger(interval: str) -> Trigger:
    """Return a trigger that starts a micro-batch every ``interval``, such as ``"1 minute"``."""
    return {"processingTime": interval}


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table, raising if the query failed."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """Output location, trigger and state settings for a streaming query.

    ``folder`` contains the ``table`` and ``checkpoint`` directories. Restarting the same query on
    the same folder resumes from its checkpoint. With ``echo``, results written per batch are also
    printed to the console.

    ``state_partitions`` (default: one per core) and ``state_store`` (default: heap for small state,
    RocksDB for growing state) are fixed when the query first starts. A snapshot is retained for
    ``snapshot_seconds`` after the next one is published.
    """

    folder: str
    trigger: Trigger = field(default_factory=lambda: AVAILABLE_NOW)
    echo: bool = False
    state_partitions: int | None = None
    state_store: str | None = None
    snapshot_seconds: float = 600

    @property
    def table(self) -> str:
        """The path of the output table."""
        return f"{self.folder}/table"

    @property
    def checkpoint(self) -> str:
        """The path of the checkpoint directory."""
        return f"{self.folder}/checkpoint"

    def batch_folder(self, batch_id: int) -> str:
        """Return the path of a batch's partition in the output table."""
        return f"{self.table}/{_BATCH_PREFIX}{batch_id}"

    def append(self, stream: DataFrame) -> StreamingTable:
        """Append each row of the stream to the table exactly once."""
        with self.state_settings(stream.sparkSession):
            query = self._start(
                stream.writeStream.format("parquet").option("path", self.table)
            )
        return self.live_table(query, empty_batch(stream))

    def append_closed(
        self, stream: DataFrame, transform: Callable[[DataFrame, int], DataFrame]
    ) -> StreamingTable:
        """Transform and append each batch of closed windows. A retry overwrites the batch's rows.

        ``transform`` also receives the 1-based number of the delivery (non-empty input batch) that
        closed the windows.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            delivery_number = self._deliveries_before(stream.sparkSession, batch_id)
            with cached(transform(batch_df, delivery_number)) as output_df:
                if output_df.count():
                    self._publish(output_df, self.batch_folder(batch_id))

        with self.state_settings(stream.sparkSession):
            query = self.for_each_batch(stream, write_batch)
        return self.live_table(query, transform(empty_batch(stream), 0))

    def fan_out(
        self,
        stream: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> dict[str, StreamingTable]:
        """Compute each batch once and append the result of each transform to its own table.

        The outputs share one checkpoint, and a retry overwrites the batch's rows in every table.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for name, transform in transforms.items():
                    self._publish(
                        transform(batch_df), self._child(name).batch_folder(batch_id)
                    )

        query = self.for_each_batch(stream, write_batch)
        empty_df = empty_batch(stream)
        return {
            name: self._child(name).live_table(query, transform(empty_df))
            for name, transform in transforms.items()
        }

    def keep_current(
        self,
        aggregate: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingTable:
        """After each batch, apply ``transform`` to the complete aggregate and publish a snapshot.

        Each snapshot is written to its own directory, so readers never see a partial write.
        """
        spark = aggregate.sparkSession
        empty_df = transform(empty_batch(aggregate))
        snapshots = files.ExpiringFolders(spark, self.snapshot_seconds)

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            path = self.batch_folder(batch_id)
            if is_write_complete(spark, path):
                # A retried batch must still update its state, without rewriting a snapshot in use.
                batch_df.write.format("noop").mode("overwrite").save()
                return
            with snapshots.successor(path):
                self._publish(transform(batch_df), path)

        def read_snapshot() -> DataFrame:
            path = self.newest_snapshot(spark)
            return read_table(spark, path, empty_df.schema) if path else empty_df

        with self.state_settings(spark):
            return StreamingTable(
                self.for_each_batch(aggregate, write_snapshot, "complete"),
                read_snapshot,
            )

    def newest_snapshot(self, spark: SparkSession) -> str | None:
        """Return the latest complete ``keep_current`` snapshot path, or None if there is none."""
        names = (
            files.list_names(spark, self.table)
            if files.exists(spark, self.table)
            else []
        )
        batch_ids = [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]
        paths = map(self.batch_folder, sorted(batch_ids, reverse=True))
        return next((path for path in paths if is_write_complete(spark, path)), None)

    def keep_by_period(
        self,
        aggregate: DataFrame,
        keys: Sequence[str],
        period: Column,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingTable:
        """Upsert an aggregate into a period-partitioned table, rewriting only affected partitions.

        ``keys`` uniquely identify the aggregate's rows, and ``period`` is an integer derived from
        them. If given, ``transform`` builds the output from complete partitions and must preserve
        the columns that ``period`` references.
        """
        spark = aggregate.sparkSession
        empty_df = empty_batch(aggregate)

        def build_table(path: str, template_df: DataFrame) -> PartitionedTable:
            schema = template_df.withColumn("period", period).schema
            return PartitionedTable(spark, path, schema, ["period"])

        totals = build_table(
            f"{self.folder}/totals" if transform else self.table, empty_df
        )
        results = build_table(self.table, transform(empty_df)) if transform else totals

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            totals.recover()
            with cached(batch_df.withColumn("period", period)) as updates:
                if not (affected_partitions := totals.partitions_of(updates)):
                    return
                existing = totals.read_only(affected_partitions)
                join_condition = [
                    existing[key].eqNullSafe(updates[key]) for key in keys
                ]
                totals.rewrite(
                    updates.unionByName(existing.join(updates, join_condition, "anti")),
                    affected_partitions,
                )
            if transform:
                output_df = transform(
                    totals.read_only(affected_partitions).drop("period")
                )
                results.replace(
                    output_df.withColumn("period", period), outdated=affected_partitions
                )
            if self.echo:
                results.read_only(affected_partitions).drop("period").show(
                    truncate=False
                )

        with self.state_settings(spark, "rocksdb"):
            query = self.for_each_batch(aggregate, upsert_batch, "update")
        return StreamingTable(query, lambda: results.read().drop("period"))

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its ID. A failed batch is replayed on restart."""
        return self._start(stream.writeStream.outputMode(mode).foreachBatch(handler))

    def live_table(
        self, query: StreamingQuery, template_df: DataFrame
    ) -> StreamingTable:
        """Pair a started query with this sink's table, read with the schema of ``template_df``."""
        spark = template_df.sparkSession
        schema = template_df.schema
        return StreamingTable(query, lambda: read_table(spark, self.table, schema))

    def state_settings(
        self, spark: SparkSession, default_store: str = "heap", is_large: bool = False
    ) -> AbstractContextManager:
        """Configure the state store for a query started within this context.

        Every state partition writes files in every batch, and adaptive query execution cannot
        coalesce them, so the default partition count is capped based on the number of cores.

        RocksDB uses changelog checkpointing, but Spark only creates state snapshots while a query
        keeps running. An ``availableNow`` query would replay the changelog row by row on every
        start, so with ``is_large`` it checkpoints RocksDB's new files after each batch instead.
        """
        conf_key = "spark.sql.shuffle.partitions"
        max_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        num_partitions = self.state_partitions or min(
            int(spark.conf.get(conf_key)), max_partitions
        )
        settings = STATE_STORES[self.state_store or default_store] | {
            conf_key: str(num_partitions)
        }
        if is_large and self.trigger == AVAILABLE_NOW:
            settings[_CHANGELOG_CHECKPOINTING] = "false"
        return scoped_settings(spark, settings)

    def _deliveries_before(self, spark: SparkSession, batch_id: int) -> int:
        """Return the number of earlier batches that had input. Must be called for every batch.

        Spark also runs no-data batches to close windows. These are detected by offsets unchanged
        from the previous batch. Each batch persists its count and offsets for the next one.
        """
        offset_log = files.read_text_file(
            spark, f"{self.checkpoint}/offsets/{batch_id}"
        )
        _version, _metadata, *offsets = offset_log.splitlines()
        counter_paths = [
            f"{self.folder}/deliveries/{i % 2}" for i in (batch_id - 1, batch_id)
        ]
        count, prev_offsets = (
            json.loads(files.read_text_file(spark, counter_paths[0]))
            if batch_id
            else (0, None)
        )
        files.write_text_file(
            spark,
            counter_paths[1],
            json.dumps([count + (offsets != prev_offsets), offsets]),
        )
        return count

    def _child(self, name: str) -> "Sink":
        return replace(self, folder=f"{self.folder}/{name}")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**self.trigger).start()

    def _publish(self, df: DataFrame, path: str) -> None:
        written_df = write_table(df, path)
        if self.echo:
            written_df.show(truncate=False)


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_local_dataframe(stream.sparkSession, [], stream.schema)
