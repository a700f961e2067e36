"""Streaming consumer that maintains the event table, trip counter and zone leaderboard."""

from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from curbline.quality.rules import ReconciliationError
from curbline.rides.events import decode_messages
from curbline.rides.windows import get_busiest_per_group
from curbline.schemas import DROPOFF, PICKUP
from curbline.sources.tables import create_local_dataframe
from curbline.sources.topics import Topic
from curbline.streaming.event_table import DEFAULT_LAYOUT, Layout, maintain_event_table
from curbline.streaming.monitoring import HealthLog, observe_arrivals, supervise
from curbline.streaming.sinks import (
    AVAILABLE_NOW,
    StreamingTable,
    Sink,
    processing_time_trigger,
)
from curbline.streaming.totals import keep_ongoing_trips
from curbline.streaming.windows import keep_window_winners


class ConsumerTables(NamedTuple):
    """The consumer's output tables."""

    events: DataFrame
    counter: DataFrame
    board: DataFrame
    health: DataFrame


@dataclass(frozen=True)
class Consumer:
    """Three streaming queries on one topic, each with a table and checkpoint under ``folder``.

    ``events`` holds the latest version of each event and is registered as ``table_name``.
    ``counter`` holds the number of ongoing trips. Both refresh every ``refresh_interval``.
    ``board`` receives the busiest pickup and dropoff zone of each window as soon as it closes.
    With ``echo``, the counter and board are also printed to the console. See ``Sink`` for the
    state store settings.
    """

    topic: Topic
    zones: DataFrame
    folder: str
    table_name: str = "ride_events"
    refresh_interval: str = "1 minute"
    table_layout: Layout = DEFAULT_LAYOUT
    echo: bool = False
    state_partitions: int | None = None
    state_store: str | None = None

    def start(self, until_caught_up: bool = False) -> dict[str, StreamingTable]:
        """Start all three queries. If one fails to start, stop those already running."""
        events = decode_messages(observe_arrivals(self.topic.stream()))

        def create_sink(name: str, interval: str) -> Sink:
            trigger = (
                AVAILABLE_NOW if until_caught_up else processing_time_trigger(interval)
            )
            state_config = self.state_partitions, self.state_store
            return Sink(f"{self.folder}/{name}", trigger, self.echo, *state_config)

        with ExitStack() as on_failure:
            board = keep_window_winners(
                events, self.zones, create_sink("board", "0 seconds")
            )
            on_failure.callback(board.query.stop)
            counter = keep_ongoing_trips(
                events, create_sink("counter", self.refresh_interval)
            )
            on_failure.callback(counter.query.stop)
            table_sink = create_sink("events", self.refresh_interval)
            table = maintain_event_table(
                events, table_sink, self.table_name, self.table_layout
            )
            on_failure.pop_all()
        return {"events": table, "counter": counter, "board": board}

    def run(self, until_caught_up: bool = False) -> ConsumerTables:
        """Run the queries and record health metrics until all finish or one fails."""
        health = HealthLog(self.zones.sparkSession, f"{self.folder}/health", self.topic)
        outputs = self.start(until_caught_up)
        supervise(outputs.values(), lambda: health.record(outputs))
        tables = {name: output.read() for name, output in outputs.items()}
        return ConsumerTables(**tables, health=health.read())


def summarize(tables: ConsumerTables) -> DataFrame:
    """Return the stored event count and top board entry per event type, plus ongoing trips."""
    event_types = create_local_dataframe(
        tables.events.sparkSession, [(PICKUP,), (DROPOFF,)], "event_type string"
    )
    stored_counts = tables.events.groupBy("event_type").count()
    return (
        event_types.join(stored_counts, "event_type", "left")
        .join(get_busiest_per_group(tables.board, ["event_type"]), "event_type", "left")
        .select(
            "event_type",
            coalesce("count", lit(0)).alias("stored_events"),
            tables.counter.select("ongoing_trips").scalar().alias("ongoing_trips"),
            "window_start",
            "location",
            "event_count",
        )
    )


def check_replay(published_df: DataFrame, tables: ConsumerTables) -> None:
    """Raise unless a full replay stored each published event once and left no ongoing trips."""
    sent_df = decode_messages(published_df).select("uuid", lit(1).alias("surplus"))
    stored_df = tables.events.select("uuid", lit(-1).alias("surplus"))
    count_diffs = (
        sent_df.unionByName(stored_df)
        .groupBy("uuid")
        .agg(F.sum("surplus").alias("surplus"))
    )
    if mismatch_count := count_diffs.filter(col("surplus") != 0).count():
        raise ReconciliationError(
            f"{mismatch_count} events differ between the log and the event table."
        )
    if ongoing_trips := tables.counter.first()["ongoing_trips"]:
        raise ReconciliationError(
            f"The counter shows {ongoing_trips} trips under way after the replay."
        )
