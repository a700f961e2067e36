from pyspark.sql.functions import col

from curbline.quality import feed, profiles, voids
from curbline.schemas import MESSAGE_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.sources.dataset import Dataset
from tests.comparing import to_sorted_rows
from tests.samples import frame, parse_timestamp, message, make_trip, wall


def make_reversal(record, **overrides):
    amount_columns = ("fare_amount", "tip_amount", "total_amount")
    return (
        record
        | {name: -record[name] for name in amount_columns if record[name] is not None}
        | overrides
    )


def test_profile_detects_duplicates_with_signed_zeros_nans_and_nulls(spark):
    tips = (0.0, -0.0, float("nan"), -float("nan"), None, None, 1.0)
    records = [
        *[make_trip(tip_amount=tip) for tip in tips],
        make_trip(source_month="2024-06"),
    ]
    pickup_time = wall("2024-05-06 10:00")
    assert to_sorted_rows(
        profiles.profile_files(frame(spark, records, TAXI_TRIP_SCHEMA))
    ) == [
        ("2024-05", 7, 3, 2, 0, 0, pickup_time, pickup_time),
        ("2024-06", 1, 0, 0, 1, 0, pickup_time, pickup_time),
    ]


def test_each_void_cancels_one_matching_trip_from_any_file(spark):
    duplicated_trip = make_trip()
    untipped_trip = make_trip(tip_amount=0.0)
    null_tip_trip = make_trip(tip_amount=None)
    records = [
        *[duplicated_trip] * 3,
        make_reversal(duplicated_trip, source_month="2024-06"),
        untipped_trip,
        *[make_reversal(untipped_trip)] * 2,
        null_tip_trip,
        make_reversal(null_tip_trip),
        make_reversal(make_trip(trip_distance=9.0)),
        make_reversal(make_trip("2024-07-01 10:00")),
    ]
    audit_df = voids.audit_voids(frame(spark, records, TAXI_TRIP_SCHEMA))
    assert to_sorted_rows(audit_df) == [("2024-05", 5, 3, 70.0, 42.0)]


def test_resends_and_single_correction_are_not_flagged_as_id_reuse(spark):
    corrected = [message(1, "a"), message(2, "a"), message(3, "a", zone=2)]
    reused = [
        message(4, 0),
        message(5, "0"),
        message(6, 0, zone=None),
        message(7, 0, "09:00"),
    ]
    reused_ids_df = feed.find_reused_ids(
        frame(spark, corrected + reused, MESSAGE_SCHEMA)
    )
    assert to_sorted_rows(reused_ids_df) == [
        ("0", 4, 3, parse_timestamp("08:00"), parse_timestamp("09:00"))
    ]


def test_feed_gap_requires_traffic_in_other_boroughs_and_ignores_isolated_messages(
    spark, zones
):
    north = [(f"08:{minute:02}", 1) for minute in range(12)] * 10
    south = [(time, 3) for time in ("08:00", "08:01", "08:10:30")] * 19
    isolated = [(time, 3) for time in ("05:00", "08:05", "11:00")]
    messages = [
        message(i, i, time, zone)
        for i, (time, zone) in enumerate(north + south + isolated)
    ]
    gaps_df = feed.find_feed_gaps(frame(spark, messages, MESSAGE_SCHEMA), zones)
    assert to_sorted_rows(gaps_df) == [
        ("South", parse_timestamp("08:02"), parse_timestamp("08:10"), 40.0)
    ]


def test_feed_gaps_at_start_and_end_of_log_are_reported(spark, zones):
    north = [(f"08:{minute:02}", 1) for minute in range(20)] * 10
    south = [(f"08:{minute:02}", 3) for minute in range(7, 12)] * 20
    messages = [
        message(i, i, time, zone) for i, (time, zone) in enumerate(north + south)
    ]
    assert to_sorted_rows(
        feed.find_feed_gaps(frame(spark, messages, MESSAGE_SCHEMA), zones)
    ) == [
        ("South", parse_timestamp("08:00"), parse_timestamp("08:07"), 35.0),
        ("South", parse_timestamp("08:12"), None, 40.0),
    ]


def test_ongoing_outage_is_reported(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    received_df = (
        dataset.ride_messages()
        .read()
        .filter(col("broker_time") < parse_timestamp("12:05"))
    )
    gaps_df = feed.find_feed_gaps(received_df, dataset.zones())
    assert to_sorted_rows(gaps_df, "silent_from", "silent_until") == [
        (parse_timestamp("11:25"), None)
    ]
