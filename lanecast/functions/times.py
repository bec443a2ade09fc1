"""Arithmetic on `timestamp_ntz` values. Every day has 86,400 seconds in any session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, weekday

_SATURDAY = 5


def seconds_between(start: Column, end: Column) -> Column:
    # `timestamp_diff` would convert via the session time zone and shift timestamps in a DST gap.
    return (end - start).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 3600.0


def days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 86400.0


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_literal(0), timestamp)


def timestamp_literal(seconds: int) -> Column:
    """Build a timestamp literal from seconds since the Unix epoch."""
    return lit(str(datetime(1970, 1, 1) + timedelta(seconds=seconds))).cast(
        "timestamp_ntz"
    )


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= _SATURDAY).cast("int")


def month_label(day: Column) -> Column:
    """Format a date as 'YYYY-MM', or 'undated' if it is null."""
    return coalesce(date_format(day.cast("date"), "yyyy-MM"), lit("undated"))
