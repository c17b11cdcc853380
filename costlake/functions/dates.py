"""Date and load window expressions. All use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
)

# Retention period of the cost service's history.
LIFETIME_MONTHS = 13

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(instant) / _SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def date_to_number(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + dayofmonth(day)


def number_to_date(number: Column) -> Column:
    """Convert an eight-digit yyyyMMdd number to a date, or null if it is not a valid date."""
    digits = when(number.between(10_000_000, 99_999_999), number).cast("int")
    year = (digits / 10_000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    return try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0)).cast("date")


def single_day_window_date(start: Column, end: Column) -> Column:
    """Return the date of a one-day window, else null. Used as the fallback for undated rows."""
    return when(start == end, start)


def date_sequence(start: Column, end: Column) -> Column:
    """Return the ascending dates from ``start`` to ``end`` inclusive; null if ``start > end``."""
    return when(start <= end, sequence(start, end))


def lifetime_start(today: Column) -> Column:
    """Return the earliest date the service retains, clamped to the end of a shorter month."""
    return add_months(today, -LIFETIME_MONTHS)


def window_label(start: Column, end: Column) -> Column:
    """Format a window as ``2025-03-01`` for one day or ``2025-03-01_to_2025-03-07`` for a range."""
    start_str = start.cast("string")
    end_str = end.cast("string")
    return when(start == end, start_str).otherwise(
        concat(start_str, lit("_to_"), end_str)
    )
