"""Date and time arithmetic that is independent of the session time zone.

Trips use *wall-clock* times (``timestamp_ntz``); events use *instants* (``timestamp``). Conversions
between the two treat wall-clock times as UTC. Spark's casts and ``date_trunc`` would use the
session time zone instead, so these helpers operate on epoch offsets.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    weekday,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = date(1970, 1, 1)


def parse_day(day: date | str) -> date:
    """Parse a date string with optional zero padding, such as ``2024-9-03``; return dates as is."""
    return day if isinstance(day, date) else datetime.strptime(day, "%Y-%m-%d").date()


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def within_days(wall_time: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter that can be pushed down to the file scan."""
    ts = col(wall_time)
    return (ts >= start_of_day(first_day)) & (
        ts < start_of_day(last_day + timedelta(days=1))
    )


def epoch_micros(wall_time: Column) -> Column:
    """Convert a wall-clock time to microseconds since the Unix epoch."""
    elapsed = wall_time - start_of_day(_EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def as_instant(wall_time: Column) -> Column:
    """Convert a wall-clock time to an instant, interpreting it as UTC."""
    return timestamp_micros(epoch_micros(wall_time))


def epoch_seconds(wall_time: str) -> Column:
    """Convert a wall-clock time to seconds since the Unix epoch, rounding down."""
    # unix_timestamp is much cheaper, but it rounds pre-epoch timestamps up.
    ts = col(wall_time)
    rounded_down = unix_seconds(as_instant(ts))
    return when(ts < start_of_day(_EPOCH), rounded_down).otherwise(unix_timestamp(ts))


def seconds_between(start: str, end: str) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, truncating both to seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_since_midnight(wall_time: str) -> Column:
    """Return the whole seconds since midnight for a wall-clock time."""
    return pmod(epoch_seconds(wall_time), lit(DAY)).cast("int")


def iso_weekday(wall_time: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(wall_time) + 1


def month_start(wall_time: str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a month string."""
    return trunc(col(wall_time).cast("date"), "month")


def format_year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def add_days(instant: str, days: int) -> Column:
    """Add days of exactly 24 hours to an instant."""
    return timestamp_micros(unix_micros(instant) + days * DAY * 1_000_000)


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing an instant, counted from the epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def period_of_year(instant: str, period_seconds: int) -> Column:
    """Return the period index, wrapping around every 366 days, or 0 for null.

    As a partition key, it preserves time locality and bounds cardinality even with bad timestamps.
    """
    period_index = coalesce(period_number(instant, period_seconds), lit(0))
    return pmod(period_index, lit(366 * DAY // period_seconds))


def period_start(instant: str, period_seconds: int) -> Column:
    """Truncate an instant to the start of its period, such as a UTC minute, hour or day."""
    return timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: str) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_hour(instant: str) -> Column:
    """Return the UTC hour (0-23) of an instant."""
    return pmod(period_number(instant, HOUR), lit(24)).cast("int")
