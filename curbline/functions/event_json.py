"""JSON serialization and deserialization of ride events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from curbline.schemas import EVENT_SCHEMA

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Read event_time as a string and validate it in parse_instant. Spark's JSON reader would also
# accept a bare number or a time-only value, filling in today's date for the latter.
_EVENT_WIRE_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.name == "event_time" else f
        for f in EVENT_SCHEMA
    ]
)

_DATE_AND_MINUTE = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def event_to_json() -> Column:
    """Serialize the event columns, truncating the time to milliseconds and omitting null fields."""
    event = struct("event_type", "event_time", "location_id", "uuid")
    return to_json(event, {"timeZone": "UTC", "ignoreNullFields": "true"})


def event_from_json(value_col: str) -> Column:
    """Deserialize message bytes into an event struct, leaving ``event_time`` as a string.

    A malformed field becomes null without affecting the others. All fields are null if the
    payload is not a complete UTF-8 JSON object.
    """
    return from_json(_decode_utf8(value_col), _EVENT_WIRE_SCHEMA, _STRICT_JSON)


def is_json_object(value_col: str) -> Column:
    """Check whether the payload is a complete UTF-8 JSON object. The result is never null."""
    corrupt_record_col = "_damaged_record"
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": corrupt_record_col}
    parsed = from_json(_decode_utf8(value_col), f"{corrupt_record_col} string", options)
    return parsed.isNotNull() & parsed[corrupt_record_col].isNull()


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    # Fast path: most timestamps are complete and in UTC, and checking three characters beats a regex.
    is_full_utc = (
        text.endswith("Z") & (text.substr(11, 1) == "T") & (text.substr(17, 1) == ":")
    )
    with_offset = (
        when(
            is_full_utc | text.rlike(rf"{_DATE_AND_MINUTE}{_SECONDS}{_OFFSET}\z"), text
        )
        .when(text.rlike(rf"{_DATE_AND_MINUTE}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_AND_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"{_DATE_AND_MINUTE}{_OFFSET}\z"),
            regexp_replace(text, _DATE_AND_MINUTE, "$0:00"),
        )
    )
    return with_offset.try_cast("timestamp")


def _decode_utf8(value_col: str) -> Column:
    return try_validate_utf8(col(value_col).cast("string"))
