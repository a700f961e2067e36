"""Small test datasets. All rows, including the corrupt messages, are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.schemas import MESSAGE_SCHEMA, RIDE_TRIP_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.sources.zones import parse_zones

ZONES = pa.Table.from_pylist(
    [
        dict(zip(("locationid", "borough", "zone_name"), row))
        for row in [
            ("1", "North", "Harbour"),
            (" 2", "North", "Hill"),
            ("003", "South", 'Old "Mill", Lower'),
            ("4", "North", "Harbour"),
            ("5", None, None),
            ("6", "North", "harbour "),
            ("7", None, "\uff21"),
            ("8", None, "\U0001f695"),
            ("264", "Not known", None),
            ("265", None, "Beyond city limits"),
            ("tbd", "South", "Planned"),
        ]
    ]
)


def wall(text):
    return None if text is None else datetime.fromisoformat(text)


def parse_timestamp(text):
    """Parse a UTC timestamp, defaulting to the live feed's date if only a time is given."""
    return wall(text if "-" in text else f"2024-10-01 {text}").replace(tzinfo=UTC)


def make_trip(pickup="2024-05-06 10:00", dropoff=None, **changes):
    """Build a trip row that defaults to a valid ten-minute card trip; ``changes`` overrides fields."""
    return {
        "tpep_pickup_datetime": wall(pickup),
        "tpep_dropoff_datetime": wall(dropoff) or wall(pickup) + timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 14.0,
        "source_month": pickup[:7],
    } | changes


def ride(pickup, dropoff, origin=1, goal=2):
    return dict(
        zip(RIDE_TRIP_SCHEMA.names, (wall(pickup), wall(dropoff), origin, goal))
    )


def make_raw_message(offset, value, key=b"1", sent="08:00"):
    return dict(zip(MESSAGE_SCHEMA.names, (offset, key, value, parse_timestamp(sent))))


def message(
    offset, uuid, event_time="08:00", zone=1, kind="pickup", sent=None, **changes
):
    """Build a well-formed message. The send time ``sent`` defaults to the event time."""
    event = {
        "event_type": kind,
        "event_time": parse_timestamp(event_time).isoformat(),
        "location_id": zone,
        "uuid": uuid,
    }
    key = None if zone is None else str(zone).encode()
    return (
        make_raw_message(offset, json.dumps(event).encode(), key, sent or event_time)
        | changes
    )


EDGE_CASE_TRIPS = [
    *[make_trip()] * 3,
    *[
        make_trip(f"2024-0{month}-15 0{month}:30", tip_amount=month / 2)
        for month in range(1, 10)
    ],
    *[make_trip(pulocationid=zone, dolocationid=9 - zone) for zone in range(1, 9)],
    *[
        make_trip(**{column: None})
        for column in TAXI_TRIP_SCHEMA.names
        if column != "source_month"
    ],
    *[make_trip(tip_amount=tip) for tip in (0.0, -0.0, -1.0, 14.0, 20.0)],
    *[make_trip(pulocationid=zone) for zone in (264, 265, 999, -1)],
    *[make_trip(dolocationid=zone) for zone in (264, 265, 999)],
    *[make_trip(total_amount=total) for total in (0.0, 249.99, 250.0)],
    make_trip(fare_amount=3.0),
    make_trip(trip_distance=0.0, passenger_count=0),
    make_trip(store_and_fwd_flag="", passenger_count=6),
    make_trip(payment_type=2, tip_amount=0.0),
    make_trip("2024-09-02 23:00", payment_type=2, pulocationid=3, dolocationid=3),
    make_trip("2024-07-01 05:00", pulocationid=3, tip_amount=None),
    make_trip("2024-09-02 12:00", pulocationid=5, tip_amount=0.0),
    make_trip("2023-12-31 23:59:59.999999", source_month="2024-01"),
    make_trip("2024-01-01 00:00"),
    make_trip("2024-09-30 23:00", "2024-09-30 23:59:59.999999"),
    make_trip("2024-09-30 23:55", "2024-10-01 00:00"),
    # This pickup falls in the DST gap of the test time zone.
    make_trip("2024-03-10 02:30:00.9", "2024-03-10 03:10:00.1"),
    make_trip("2024-05-06 10:00", "2024-05-06 09:00"),
    make_trip("2024-05-06 10:00", "2024-05-06 10:00"),
    make_trip("2024-02-29 08:00", source_month="2024-05"),
    make_trip("2024-02-29 08:00", source_month=""),
    make_trip("1969-12-31 23:59:59.5", source_month="Old/files=1"),
]

EDGE_CASE_RIDES = [
    *[ride("2024-09-03 08:00", "2024-09-03 08:10")] * 3,
    ride("2024-09-03 08:00", "2024-09-03 08:00", 4, 4),
    ride("2024-09-03 08:10", "2024-09-03 08:10:30", 2, 999),
    ride("2024-09-03 19:59:59.999999", "2024-09-03 20:00", 3, None),
    ride("2024-09-03 20:00:29.9994", "2024-09-03 20:00:30", 5, 5),
    ride("2024-09-03 20:00:29.9996", "2024-09-03 23:59:59.999", 5, None),
    ride("2024-09-03 22:00", "2024-09-03 21:00", 264, 265),
    ride("2024-09-03 23:50", "2024-09-04 00:10"),
    ride("2024-03-10 02:30", "2024-03-10 03:30", 7, 8),
    ride("2024-09-25 12:00", None, 6, 1),
    ride(None, "2024-09-03 12:00"),
    ride(None, None, None, None),
    ride("1969-12-31 23:59:30.5", "1970-01-01 00:00:10"),
]

EDGE_CASE_MESSAGES = [
    message(-5, 1, "05:00"),
    message(0, "1", "05:00"),
    message(1, 2, "05:01", zone=2),
    message(2, 3, "05:58", kind="dropoff"),
    message(3, 4, "05:50", sent="06:00"),
    message(4, 5, "05:00", sent="06:30"),
    message(5, 2, "05:01", zone=3, sent="07:00"),
    message(6, 6, "07:00:00.000001", zone=999),
    message(7, 6, "06:59", zone=4, sent="06:59"),
    message(8, "", "09:00", zone=None),
    message(9, None, "09:00", zone=5),
    message(10, 7, "09:00", kind="PICKUP", msg_key=b""),
    message(11, 8, "09:00", kind=None, msg_key=b"a/b=%" * 80),
    message(12, 9, "2019-01-01 00:00", kind="", sent="09:00", msg_key=b"007"),
    message(13, 13, "1969-12-31 23:58:30", sent="05:00"),
    message(2**30, 3, "05:58", kind="dropoff", sent="18:00"),
    message(2**50, 10, "19:00", zone=2, kind="dropoff"),
    message(2**62, 11, "19:10", zone=999),
    message(2**62 + 1, 12, "23:00", zone=None),
    *[
        make_raw_message(offset, value)
        for offset, value in enumerate(
            [
                None,
                b"",
                b"  ",
                b"{}",
                b"null",
                b"17",
                b'[{"uuid":20,"event_type":"pickup"}]',
                b'{"uuid":21,"event_type":"pickup"',
                b"{'uuid':22,'event_type':'pickup'}",
                b'{"uuid":"\xff","event_type":"pickup"}',
                b'{"UUID":23,"event_type":"dropoff","location_id":1}',
                b'{"location_id":"1","uuid":24,"event_type":"pickup","event_time":"soon"}',
                b'{"location_id":4294967297,"uuid":25,"device":{"location_id":1,"uuid":0}}',
                b'{"uuid":26,"event_type":"pickup","event_time":"2024-10-01T04:00:00-04:00"}',
                b'{"event_time":"2024-10-01T08:00:00.000",\n"event_type":"pickup","uuid":"26"}',
            ],
            start=100,
        )
    ],
]


def arrow(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema):
    return spark.createDataFrame(arrow(rows, schema), schema)


def zones(spark):
    return parse_zones(spark.createDataFrame(ZONES))


def write_file(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(rows, schema), path)


def write_dataset(data_dir, trips=(), rides=(), messages=()):
    write_file(data_dir / "taxi_trips.parquet", trips, TAXI_TRIP_SCHEMA)
    write_file(data_dir / "ride_trips.parquet", rides, RIDE_TRIP_SCHEMA)
    write_file(data_dir / "ride_messages.parquet", messages, MESSAGE_SCHEMA)
    pq.write_table(ZONES, data_dir / "taxi_zones.parquet")
    return str(data_dir)
