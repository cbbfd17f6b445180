"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, lit, month, trunc, window, year

from reelhouse.schema import TIMESTAMP


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, avoiding the system time zone conversion done by `lit`."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"warehouse times carry no zone, but got {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP)


def interval(duration: str) -> Column:
    """Build an interval literal from a Spark window duration string, such as '30 minutes'."""
    return expr(f"INTERVAL {duration}")


def tumbling_window_start(time: str, duration: str) -> Column:
    """Return the start of the tumbling window that contains `time`."""
    return window(time, duration)["start"]


def month_start(time: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of the month."""
    return trunc(time.cast("date"), "month").cast(TIMESTAMP)


def month_index(time: Column) -> Column:
    """Return a sequential calendar month index, for computing differences in months."""
    day = time.cast("date")
    return year(day) * 12 + month(day)


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds with microsecond precision, negative if `end` precedes `start`."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since 1970-01-01 in warehouse time, with no time zone conversion."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), time)


def completed_years(born: Column, day: Column) -> Column:
    """Return the age in years on `day`. A 29 February birthday is 1 March in non-leap years."""

    def to_month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    is_before_birthday = to_month_day(day) < to_month_day(born)
    return year(day) - year(born) - is_before_birthday.cast("int")
