"""Timezone-independent timestamp arithmetic.

Invoice timestamps have no time zone, and some fall in a daylight saving gap. ``date_format``, ``date_trunc``
and ``timestamp_diff`` convert through the session time zone and would shift them; these functions do not.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def clock_time(value: str | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a value such as ``"2023-10-01"`` or ``"2023-10-01 08:30"``."""
    return F.lit(value and str(value)).cast("timestamp_ntz")


def in_time_range(timestamp: Column | str, start: str, end: str) -> Column:
    """Check whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (_to_column(timestamp) >= clock_time(start)) & (
        _to_column(timestamp) < clock_time(end)
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return _to_column(timestamp) + F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return F.floor(seconds_between(start, end) / MINUTE)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole 24-hour periods, not calendar days: 19:00 to 08:00 the next morning is 0."""
    return F.floor(seconds_between(start, end) / DAY)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp, counted from the Unix epoch."""
    return F.floor(seconds_between(clock_time("1970-01-01"), timestamp) / seconds)


def calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, a cheap grouping key that is consecutive across years."""
    day = calendar_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def format_month_number(month_index: Column | str) -> Column:
    """Format a ``month_number`` as YYYY-MM."""
    month_index = _to_column(month_index)
    first_day = F.make_date(
        F.floor(month_index / 12).cast("int"),
        (month_index % 12 + 1).cast("int"),
        F.lit(1),
    )
    return F.substring(first_day.cast("string"), 1, 7)


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM."""
    return F.substring(calendar_date(timestamp).cast("string"), 1, 7)


def format_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM."""
    return F.substring(_to_column(timestamp).cast("string"), 1, 16)
