"""Rounding, clipping and comparisons that do not depend on floating-point summation order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    rint,
    transform,
    try_sum,
    when,
)

# Values this close to a threshold or rounding midpoint are treated as equal to it. Floating-point
# error in sums varies with partitioning, and must not change a published figure.
TOLERANCE = 1e-9


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, treating a value within `TOLERANCE` of the midpoint as a tie."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) >= 0.5 - TOLERANCE * scale
    # Adding zero turns -0.0 into 0.0.
    return when(is_tie, rint(scaled / 2) * 2).otherwise(nearest) / scale + 0.0


def sum_currency(amount: Column) -> Column:
    """Sum two-decimal amounts exactly, defaulting to 0. Fall back to doubles on overflow."""
    as_decimal = amount.try_cast("decimal(38,2)")
    total = when(
        F.count(as_decimal) == F.count(amount), try_sum(as_decimal).cast("double")
    )
    return coalesce(total, F.sum(amount), lit(0.0))


def clip_lower(value: Column, lower: float) -> Column:
    """Clip `value` to a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value < lower, float(lower)).otherwise(value)


def clip_upper(value: Column, upper: float) -> Column:
    """Clip `value` to an upper bound. Unlike `least`, this preserves nulls."""
    return when(value > upper, float(upper)).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to a range, preserving nulls."""
    too_low, too_high = value < lower, value > upper
    return when(too_low, float(lower)).when(too_high, float(upper)).otherwise(value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with a minimum denominator of 1, so that tiny amounts cannot inflate the ratio."""
    return numerator / greatest(denominator, lit(1.0))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def fill_non_finite(value: Column, fill_value: float | None) -> Column:
    """Replace null, NaN and infinite values with `fill_value`."""
    return when(is_finite(value), value).otherwise(fill_value)


def meets_threshold(value: Column, threshold: float) -> Column:
    """Check whether `value >= threshold`, within `TOLERANCE`."""
    return value >= threshold - TOLERANCE


def exceeds_threshold(value: Column, threshold: float) -> Column:
    """Check whether `value` exceeds `threshold` by more than `TOLERANCE`."""
    return value > threshold + TOLERANCE


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def tail_mean(values: Column, count: int) -> Column:
    """Return the mean of an array's last `count` elements."""
    return array_sum(F.slice(values, -count, count)) / count


def sum_squared_deviations(values: Column, mean: Column) -> Column:
    """Sum an array's squared deviations from `mean`, which should be a plain column reference."""
    return array_sum(transform(values, lambda value: (value - mean) * (value - mean)))
