import json
from collections import Counter
from datetime import date, datetime

import pytest

from curbline.rides import backfill, balances, queries, replay, sql, windows
from curbline.rides.events import explode_trip_events
from curbline.schemas import RIDE_TRIP_SCHEMA
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import EDGE_CASE_RIDES, frame, parse_timestamp, ride

DATA_DIR_FIXTURES = ["odd_dir", "medium_dir", "empty_dir"]
EVENT_COLUMNS = ("event_type", "event_time", "location_id")


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_replay_publishes_each_service_day_event_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    replay_df = queries.ride_event_replay(spark, data_dir)
    expected_sql = f"""
        WITH {sql.build_events_cte(sql.ON_SERVICE_DAY)}
        SELECT * REPLACE (date_trunc('milliseconds', event_time) AS event_time) FROM events"""
    assert_same_rows(replay_df.select(*EVENT_COLUMNS), run_sql(data_dir, expected_sql))

    messages = replay_df.toArrow().to_pylist()
    manifest = run_sql(data_dir, sql.REPLAY_SLICE_MANIFEST).to_pylist()
    slice_sizes = Counter(
        {row["slice"]: row["pickups"] + row["dropoffs"] for row in manifest}
    )
    assert Counter(message["slice"] for message in messages) == slice_sizes
    assert len({message["uuid"] for message in messages} - {None}) == len(messages)
    for message in messages:
        payload = json.loads(message["msg_value"])
        location_id = message["location_id"]
        payload["event_time"] = datetime.fromisoformat(payload["event_time"])
        assert payload == {
            c: message[c] for c in (*EVENT_COLUMNS, "uuid") if message[c] is not None
        }
        assert message["msg_key"] == (None if location_id is None else str(location_id))


def test_slice_manifest_uses_custom_slice_config(spark):
    rides_df = frame(
        spark, [ride("2024-09-04 11:59:59", "2024-09-04 22:00")], RIDE_TRIP_SCHEMA
    )
    manifest_df = replay.build_slice_manifest(
        rides_df, "2024-9-4", replay.SliceConfig(12, 5 * 3600)
    )
    assert to_sorted_rows(manifest_df) == [
        (0, 1, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 1, 0),
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_backfill_writes_each_event_once_to_its_date_partition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history_df = queries.ride_event_backfill(spark, data_dir)
    events_cte = sql.build_events_cte(
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
    )
    expected_sql = f"WITH {events_cte} SELECT *, CAST(event_time AS DATE) AS event_date FROM events"
    assert_same_rows(history_df.drop("uuid"), run_sql(data_dir, expected_sql))
    assert history_df.select("uuid").dropna().distinct().count() == history_df.count()


def test_uuids_are_stable_when_rides_are_reordered_or_added(spark, tmp_path):
    history_table = backfill.event_history(spark, str(tmp_path))
    backfill.backfill_events(
        frame(spark, EDGE_CASE_RIDES, RIDE_TRIP_SCHEMA), history_table
    )
    before = to_sorted_rows(history_table.read())

    updated_rides = [
        EDGE_CASE_RIDES[0],
        ride("2024-09-03 07:00", "2024-09-03 08:10"),
        *reversed(EDGE_CASE_RIDES),
    ]
    backfill.backfill_events(
        frame(spark, updated_rides, RIDE_TRIP_SCHEMA).repartition(3), history_table
    )

    after = to_sorted_rows(history_table.read())
    assert set(before) < set(after)
    assert len(after) == len(before) + 4


def test_backfill_rerun_overwrites_only_requested_date(spark, tmp_path):
    history_table = backfill.event_history(spark, str(tmp_path))
    overnight_ride = ride("2024-09-03 23:50", "2024-09-04 00:10")
    backfill.backfill_events(
        frame(spark, [overnight_ride], RIDE_TRIP_SCHEMA), history_table
    )

    def rerun_and_count_by_date(rides):
        backfill.backfill_events(
            frame(spark, rides, RIDE_TRIP_SCHEMA), history_table, ["2024-9-4"]
        )
        return Counter(
            day for (day,) in to_sorted_rows(history_table.read(), "event_date")
        )

    assert rerun_and_count_by_date([overnight_ride] * 3) == {
        date(2024, 9, 3): 1,
        date(2024, 9, 4): 3,
    }
    assert rerun_and_count_by_date([]) == {date(2024, 9, 3): 1}


def make_feed_day_rides(spark, *rows):
    """Build a DataFrame of rides on 2024-10-01 from start/end times and optional zone IDs."""
    rides = [
        ride(f"2024-10-01 {start}", f"2024-10-01 {end}", *zone_ids)
        for start, end, *zone_ids in rows
    ]
    return frame(spark, rides, RIDE_TRIP_SCHEMA)


def test_leaderboard_counts_wins_and_breaks_ties_by_lowest_zone_id(spark, zones):
    # Zone 2 wins the pickup windows starting at 07:56 and 07:57. Zone 1 wins the next three on
    # the tiebreak and the last two outright.
    rides_df = make_feed_day_rides(
        spark, *[("08:00", "09:00", 2), ("08:02", "09:00", 1)] * 2
    )
    leaderboard_df = windows.build_zone_leaderboard(
        windows.count_historical_windows(explode_trip_events(rides_df), zones)
    )
    assert to_sorted_rows(leaderboard_df.drop("location")) == [
        ("dropoff", 2, 5, 4, parse_timestamp("08:56")),
        ("pickup", 1, 5, 2, parse_timestamp("07:58")),
        ("pickup", 2, 2, 2, parse_timestamp("07:56")),
    ]


def test_ongoing_rides_peak_includes_sub_minute_rides_and_nets_simultaneous_events(
    spark,
):
    times = [
        ("08:00", "08:02"),
        ("08:00:20", "08:00:40"),
        ("08:02", "08:03"),
        ("08:03", "08:03"),
    ]
    assert to_sorted_rows(
        balances.count_ongoing_rides(make_feed_day_rides(spark, *times))
    ) == [
        (parse_timestamp("08:00"), 2, 1, 1, 2),
        (parse_timestamp("08:02"), 1, 1, 1, 1),
        (parse_timestamp("08:03"), 1, 2, 0, 0),
    ]


def test_cumulative_net_flow_resets_at_midnight(spark):
    rides = [
        ride("2024-10-01 22:10", "2024-10-01 23:05"),
        ride("2024-10-01 23:50", None),
    ]
    rides.append(ride("2024-10-01 23:55", "2024-10-02 00:05", origin=2, goal=1))
    assert to_sorted_rows(
        balances.compute_hourly_net_flow(frame(spark, rides, RIDE_TRIP_SCHEMA))
    ) == [
        (1, parse_timestamp("22:00"), 1, 0, -1, -1),
        (1, parse_timestamp("23:00"), 1, 0, -1, -2),
        (1, parse_timestamp("2024-10-02 00:00"), 0, 1, 1, 1),
        (2, parse_timestamp("23:00"), 1, 1, 0, 0),
    ]
