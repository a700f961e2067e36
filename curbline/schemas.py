"""Explicit input schemas. No job infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Codes used in the meter's payment_type column.
PAYMENT_CARD = 1
PAYMENT_CASH = 2

# Placeholder zone IDs that do not map to a real location.
UNKNOWN_ZONE = 264
OUTSIDE_CITY = 265

# Ride event types.
PICKUP = "pickup"
DROPOFF = "dropoff"

# One meter record of a street-hail trip; source_month identifies its monthly source file.
TAXI_TRIP_SCHEMA = StructType(
    [
        StructField(PICKUP_TIME, TimestampNTZType()),
        StructField(DROPOFF_TIME, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("source_month", StringType()),
    ]
)

# One ride-hail trip.
RIDE_TRIP_SCHEMA = StructType(
    [
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
    ]
)

# One message on the event topic: the key is the zone ID and the value is the event as JSON.
# Offsets are per partition; msg_partition may be null for a single-partition topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("broker_time", TimestampType()),
        StructField("msg_partition", IntegerType()),
    ]
)

# The event payload of a message.
EVENT_SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("location_id", IntegerType()),
    ]
)
