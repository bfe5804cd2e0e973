"""Date and time arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``unix_millis`` and ``timestampdiff`` use the session time zone and shift
times that fall in a DST gap. These helpers are independent of the session and host time zones.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_part,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    trunc,
    unix_date,
)

# Maximum offset in milliseconds, before or after the Unix epoch, that a timestamp can represent.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))


def to_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole milliseconds since the Unix epoch."""
    return floor(epoch_seconds(timestamp) * 1000).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch as an exact decimal."""
    return (_to_column(timestamp) - timestamp_literal(_EPOCH)).cast("decimal(20,6)")


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def period_of(timestamp: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``week`` or ``month``."""
    if unit not in ("day", "week", "month"):
        raise ValueError(f"a period is a day, a week or a month, not {unit!r}")
    return day_of(timestamp) if unit == "day" else trunc(day_of(timestamp), unit)


def period_start(day: date, unit: str) -> date:
    """Truncate a Python date to the start of its period, matching ``period_of``."""
    return day - timedelta(
        days={"day": 0, "week": day.weekday(), "month": day.day - 1}[unit]
    )


def time_of_day(timestamp: Column | str) -> Column:
    """Return the interval since midnight."""
    return _to_column(timestamp) - day_of(timestamp).cast("timestamp_ntz")


def is_on_the_hour(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on an hour boundary, at microsecond precision."""
    return (minute(timestamp) == 0) & (date_part(lit("second"), timestamp) == 0)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return unix_date(day_of(timestamp)).cast("bigint") * 24 + hour(timestamp)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add ``hours``, which may be negative, to a timestamp."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
