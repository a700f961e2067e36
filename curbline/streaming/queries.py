"""Streaming job entry points. Each processes all available input in a data directory and stops."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from curbline.functions.clock import HOUR, period_start
from curbline.models import splits, tip_model
from curbline.rides.events import decode_messages
from curbline.rides.replay import replay_day
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.sources.topics import FolderTopic
from curbline.streaming import event_table, landing, totals, trip_files, windows
from curbline.streaming.consumer import Consumer, check_replay
from curbline.streaming.monitoring import supervise
from curbline.streaming.sinks import Sink
from curbline.trips.features import build_dated_tip_features


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every message as a typed event, with nulls for fields that cannot be parsed."""
    return landing.land_events(
        _read_event_stream(spark, data_dir), _create_sink(spark, "decoded")
    ).result()


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages missing a UUID or event type and return them with a rejection reason."""
    outputs = landing.land_with_quarantine(
        _read_event_stream(spark, data_dir), _create_sink(spark, "quarantine")
    )
    supervise(outputs.values())
    return outputs["rejected"].read().drop("msg_key", "msg_value")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate events, treating corrections as distinct events."""
    return landing.land_distinct_events(
        _read_event_stream(spark, data_dir), _create_sink(spark, "distinct")
    ).result()


def stream_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages into a table that holds the latest version of each event."""
    events = _read_event_stream(spark, data_dir)
    sink = _create_sink(spark, "event-table")
    table = event_table.maintain_event_table(events, sink, _generate_table_name())
    return table.result().drop("msg_partition")


def event_table_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events, then query the catalog table for counts per hour, zone and event type."""
    events = _read_event_stream(spark, data_dir)
    table_name = _generate_table_name()
    supervise(
        [
            event_table.maintain_event_table(
                events, _create_sink(spark, "event-table"), table_name
            )
        ]
    )
    return (
        spark.table(table_name)
        .filter(col("event_time").isNotNull())
        .groupBy(
            period_start("event_time", HOUR).alias("hour_start"),
            "location_id",
            "event_type",
        )
        .agg(count("*").alias("event_count"))
    )


def stream_ongoing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of ongoing trips: total pickups minus total dropoffs."""
    return totals.keep_ongoing_trips(
        _read_event_stream(spark, data_dir), _create_sink(spark, "counter")
    ).result()


def stream_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of pickups, dropoffs and net vehicle inflow per zone."""
    events = _read_event_stream(spark, data_dir)
    zones = Dataset(spark, data_dir).zones()
    return totals.keep_zone_balances(
        events, zones, _create_sink(spark, "zone-balances")
    ).result()


def stream_distinct_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message and approximate distinct event counts to show the duplicate rate."""
    events = _read_event_stream(spark, data_dir)
    return totals.keep_distinct_estimates(
        events, _create_sink(spark, "distinct-estimates")
    ).result()


def stream_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a zone's share of citywide pickups exceeds three times its baseline."""
    events = _read_event_stream(spark, data_dir)
    historical_rides = Dataset(spark, data_dir).ride_trips()
    return totals.keep_surges(
        events, historical_rides, _create_sink(spark, "surges")
    ).result()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per zone for each closed five-minute window."""
    events = _read_event_stream(spark, data_dir)
    zones = Dataset(spark, data_dir).zones()
    return windows.keep_zone_counts(
        events, zones, _create_sink(spark, "zone-counts")
    ).result()


def stream_busiest_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest pickup zone and dropoff zone for each closed five-minute window."""
    events = _read_event_stream(spark, data_dir)
    zones = Dataset(spark, data_dir).zones()
    return windows.keep_window_winners(
        events, zones, _create_sink(spark, "window-winners")
    ).result()


def stream_recent_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citywide pickups and dropoffs over a five-minute window that slides every minute."""
    return windows.keep_city_counts(
        _read_event_stream(spark, data_dir), _create_sink(spark, "city-counts")
    ).result()


def replay_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a day of rides into the consumer, validate its output and return the leaderboard."""
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "replayed-topic"))
    replay_day(dataset.ride_trips(), topic)
    consumer = Consumer(
        topic,
        dataset.zones(),
        new_scratch_path(spark, "consumer"),
        _generate_table_name(),
    )
    tables = consumer.run(until_caught_up=True)
    check_replay(topic.read(), tables)
    return tables.board


def stream_tip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly card tip profiles per pickup zone as trip files arrive."""
    dataset = Dataset(spark, data_dir)
    sink = _create_sink(spark, "tip-profiles")
    return trip_files.maintain_tip_profiles(
        dataset.arriving_taxi_trips(), dataset.zones(), sink
    ).result()


def stream_tip_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tip model on earlier months, then score the holdout month as a stream."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "tip-model")
    zones = dataset.zones()
    features = splits.filter_known_tips(
        build_dated_tip_features(dataset.taxi_trips(), zones)
    )
    train_df, _ = splits.split_by_date(features, splits.HOLDOUT_START)
    tip_model.fit_tip_model(train_df).save(spark, model_path)
    return trip_files.maintain_tip_predictions(
        dataset.arriving_taxi_trips(),
        zones,
        model_path,
        splits.HOLDOUT_START,
        _create_sink(spark, "scores"),
    ).result()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(Dataset(spark, data_dir).ride_messages().stream())


def _create_sink(spark: SparkSession, name: str) -> Sink:
    return Sink(new_scratch_path(spark, name))


def _generate_table_name() -> str:
    return f"ride_events_{uuid.uuid4().hex[:12]}"
