"""Date, HHMM time and schedule expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    least,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

MINUTES_PER_DAY = 24 * 60
_SECONDS_PER_HOUR = 60 * 60
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def is_valid_clock(col_name: str) -> Column:
    """Check whether an HHMM value is a valid time of day; 2400 means end of day."""
    return col(col_name).between(0, 2400) & (col(col_name) % 100 < 60)


def clock_hour(col_name: str) -> Column:
    """Extract the hour from an HHMM value, mapping 2400 to hour 23."""
    return least(floor(col(col_name) / 100), lit(23)).cast("int")


def clock_minute(col_name: str) -> Column:
    """Convert a valid HHMM value to minutes since midnight."""
    return (floor(col(col_name) / 100) * 60 + col(col_name) % 100).cast("int")


def landing_minute() -> Column:
    """Return minutes from the start of ``dep_date`` to scheduled arrival, possibly the next day."""
    is_overnight = col("arr_time") < col("dep_time")
    return clock_minute("arr_time") + when(is_overnight, MINUTES_PER_DAY).otherwise(0)


def epoch_minute(minute_of_day: Column) -> Column:
    """Convert a minute offset from the start of ``dep_date`` to minutes since the Unix epoch."""
    return unix_date("dep_date").cast("bigint") * MINUTES_PER_DAY + minute_of_day


def weekday(date: Column | str) -> Column:
    """Return the ISO day of the week (Monday is 1)."""
    return F.weekday(date) + 1


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(date) * 12 + month(date)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    hours = floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return timestamp_seconds(hours * _SECONDS_PER_HOUR)


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)
