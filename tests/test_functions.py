import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from curbline.functions import clock
from curbline.functions.event_json import parse_instant
from curbline.rides.events import decode_messages, encode_messages
from curbline.schemas import EVENT_SCHEMA
from curbline.sources.tables import create_local_dataframe
from tests.comparing import to_sorted_rows
from tests.samples import parse_timestamp, wall


def test_parse_day_accepts_unpadded_dates():
    assert (
        clock.parse_day("2024-9-03")
        == clock.parse_day(date(2024, 9, 3))
        == date(2024, 9, 3)
    )
    with pytest.raises(ValueError):
        clock.parse_day("2024-02-30")


@pytest.mark.parametrize(
    "text",
    ["2024-03-10 02:30:00.000001", "2024-11-03 01:30:00", "1969-12-31 23:59:59.5"],
)
def test_timestamp_ntz_is_treated_as_utc_regardless_of_session_time_zone(spark, text):
    timestamps_df = create_local_dataframe(spark, [(wall(text),)], "wall timestamp_ntz")
    derived_df = timestamps_df.withColumn("at", clock.as_instant(col("wall"))).select(
        "at",
        clock.period_start("at", clock.HOUR).alias("hour_start"),
        clock.utc_date("at").alias("day"),
        clock.utc_hour("at").alias("hour"),
        clock.seconds_since_midnight("wall").alias("second"),
    )
    instant = parse_timestamp(text)
    hour_start = instant.replace(minute=0, second=0, microsecond=0)
    second_of_day = instant.hour * 3600 + instant.minute * 60 + instant.second
    assert to_sorted_rows(derived_df) == [
        (instant, hour_start, instant.date(), instant.hour, second_of_day)
    ]


def test_iso_timestamps_without_offset_default_to_utc(spark):
    expected = {
        "2024-10-01T08:15:02.000Z": parse_timestamp("08:15:02"),
        "2024-10-01T08:15:02.123456": parse_timestamp("08:15:02.123456"),
        "2024-10-01T04:15:02-04:00": parse_timestamp("08:15:02"),
        "2024-10-01T10:15:02+0200": parse_timestamp("08:15:02"),
        "2024-10-01T08:15": parse_timestamp("08:15"),
        "2024-10-01T09:15+01": parse_timestamp("08:15"),
        "2024-02-30T08:15:02Z": None,
        "08:15:02": None,
        "2024": None,
        "now": None,
        "": None,
    }
    texts_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert (
        dict(to_sorted_rows(texts_df.select("text", parse_instant(col("text")))))
        == expected
    )


def test_events_round_trip_through_message_encoding(spark):
    events = [
        ('quo"te é', "pickup", parse_timestamp("08:00:00.123"), 77),
        ("zoneless", "dropoff", parse_timestamp("1969-12-31 23:59:59.999"), None),
    ]
    messages_df = encode_messages(create_local_dataframe(spark, events, EVENT_SCHEMA))
    assert to_sorted_rows(decode_messages(messages_df), *EVENT_SCHEMA.names) == events

    (null_key, value_without_zone), (zone_key, value_with_zone) = to_sorted_rows(
        messages_df, "msg_key", "msg_value"
    )
    assert (null_key, zone_key) == (None, b"77")
    assert list(json.loads(value_without_zone)) == ["event_type", "event_time", "uuid"]
    assert json.loads(value_with_zone)["event_time"] == "2024-10-01T08:00:00.123Z"
