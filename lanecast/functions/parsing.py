"""Strict parsers for exported text. Invalid values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from lanecast.functions.numeric import is_finite

# Spark's casts validate the rest, but alone would accept bare dates, time zones, '1d' or '0x1p3'.
_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMBER_PATTERN = r"\A[ 0-9.eE+-]++\z"

# Years outside this range are sentinel values such as 0000 and 9999, not real timestamps.
MIN_YEAR = 1678
MAX_YEAR = 2261


def parse_text(text: Column) -> Column:
    """Convert empty strings to null. Other values are unchanged, including whitespace and case."""
    return when(text != "", text)


def parse_time(text: Column) -> Column:
    """Parse exactly `YYYY-MM-DD HH:MM:SS` as a timestamp without a time zone."""
    in_range = (text >= str(MIN_YEAR)) & (text < str(MAX_YEAR + 1))
    return when(
        in_range & text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, which may be padded, signed or in scientific notation."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse an integral number that fits in 32 bits, so '2.0' and '02' both give 2."""
    value = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (value == rint(value)), value.try_cast("int")
    )
