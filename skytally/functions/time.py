"""UTC date and time functions that do not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

# Durations in microseconds, the unit of ``unix_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds since the epoch."""
    return call_function(
        "div", _period_start(timestamp, period_micros), lit(period_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_period_start(timestamp, HOUR))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (unix_micros(end) - unix_micros(start)) / MINUTE


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` takes no time zone."""
    formatted = to_csv(
        struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(isnotnull(timestamp), formatted)


def _period_start(timestamp: Column | str, period_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))
