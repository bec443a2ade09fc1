"""Fixed-point encoding of doubles, so values can be added to a total and retracted exactly.

A finite double is encoded as an integer that fits in a long, scaled by its `magnitude_band`.
Sums within a band are exact and order-independent, and values from different bands are only
combined when the totals are reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, zeroifnull

_BAND_BITS = 8
_PRECISION_BITS = 53


def magnitude_band(amount: Column) -> Column:
    """Return the amount's base-256 order of magnitude, or null for 0."""
    return floor(log2(F.abs(amount)) / _BAND_BITS).cast("int")


def to_fixed_point(amount: Column) -> Column:
    scaled = _times_power_of_two(
        amount, _PRECISION_BITS - _BAND_BITS * magnitude_band(amount)
    )
    return zeroifnull(scaled.cast("long")).cast("decimal(38,0)")


def from_fixed_point(scaled_total: Column, band: Column) -> Column:
    exponent = _BAND_BITS * band - _PRECISION_BITS
    return zeroifnull(_times_power_of_two(scaled_total.cast("double"), exponent))


def _times_power_of_two(value: Column, exponent: Column) -> Column:
    """Multiply by `2**exponent` in two steps, since the power alone may overflow or underflow."""
    half = floor(exponent / 2)
    return value * F.pow(2, half) * F.pow(2, exponent - half)
