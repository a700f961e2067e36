"""Entry points for the ride-hail jobs. Each runs against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.rides import backfill, balances, replay, windows
from curbline.rides.events import decode_messages, explode_trip_events
from curbline.schemas import EVENT_SCHEMA
from curbline.session import new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.sources.topics import FolderTopic


def ride_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one service day's events in time slices, and read them back from the topic."""
    topic = FolderTopic(spark, new_scratch_path(spark, "replayed-topic"))
    replay.replay_day(Dataset(spark, data_dir).ride_trips(), topic)
    return decode_messages(topic.read()).select(
        replay.DEFAULT_SLICE_CONFIG.slice_of_event(),
        "msg_key",
        col("msg_value").cast("string"),
        *EVENT_SCHEMA.names,
    )


def replay_slice_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups and dropoffs in each replay slice, and the ongoing rides at its end."""
    return replay.build_slice_manifest(Dataset(spark, data_dir).ride_trips())


def ride_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ride events with stable IDs, partitioned by day, and read them back."""
    history = backfill.event_history(spark, new_scratch_path(spark, "event-history"))
    backfill.backfill_events(Dataset(spark, data_dir).ride_trips(), history)
    return history.read()


def ride_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's sliding-window zone counts in batch over all rides."""
    dataset = Dataset(spark, data_dir)
    return windows.count_historical_windows(
        explode_trip_events(dataset.ride_trips()), dataset.zones()
    )


def ride_busiest_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest pickup and dropoff zone per five-minute window over all rides."""
    return windows.get_busiest_per_window(ride_window_counts(spark, data_dir))


def ride_busiest_zone_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the five-minute windows in which each zone was busiest, and report when it peaked."""
    return windows.build_zone_leaderboard(ride_window_counts(spark, data_dir))


def ongoing_trips_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing and peak number of ongoing rides per minute."""
    return balances.count_ongoing_rides(Dataset(spark, data_dir).ride_trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net vehicle inflow per zone, with a daily running total."""
    return balances.compute_hourly_net_flow(Dataset(spark, data_dir).ride_trips())
