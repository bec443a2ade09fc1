"""Exact quantiles for columns of any size.

Spark's exact `percentile` counts every distinct value in a single task. To limit memory use, values
are first clamped to narrow bounds around the quantile, which preserves the result and leaves few
distinct values. The bounds come from quantile sketches with bounded rank error. Each sketch pass
narrows them about 250-fold, and no pass shuffles input rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    percentile,
    percentile_approx,
    struct,
    when,
)

from lanecast.functions.numeric import clip_lower, clip_upper

# Maximum number of distinct values per column that the exact step may hold in memory.
MAX_EXACT_VALUES = 150_000

_GRID_STEPS = 1_000


def quantile_grid(column: Column, num_steps: int) -> Column:
    """Aggregate to `num_steps + 1` evenly spaced quantiles, each within a quarter step in rank."""
    probabilities_sql = ", ".join(
        f"{step / num_steps}d" for step in range(num_steps + 1)
    )
    return percentile_approx(
        column, F.expr(f"array({probabilities_sql})"), 4 * num_steps
    ).alias("grid")


@dataclass(frozen=True)
class _QuantileBounds:
    """Bounds on a quantile (None if unbounded), with at most `inside` values strictly between."""

    inside: int
    low: float | None = None
    high: float | None = None

    def clamp(self, column: Column) -> Column:
        column = column if self.low is None else clip_lower(column, self.low)
        return column if self.high is None else clip_upper(column, self.high)

    def sketch(self, column: Column) -> Column:
        """Build the sketch aggregate that `narrowed` uses to compute the next bounds."""
        is_below = lit(False) if self.low is None else column <= self.low
        is_above = lit(False) if self.high is None else column >= self.high
        in_bounds_value = when(~is_below & ~is_above, column)
        return struct(
            count_if(is_below).alias("below"),
            F.count(in_bounds_value).alias("inside"),
            quantile_grid(in_bounds_value, _GRID_STEPS),
        )

    def narrowed(self, sketch: Row, rank: float) -> _QuantileBounds:
        """Return tighter bounds on the zero-based `rank`, padded by one step for sketch error."""
        if sketch.inside == 0:
            return _QuantileBounds(0, self.low, self.high)
        values_per_step = sketch.inside / _GRID_STEPS
        low_index = min(
            math.floor((rank - 1 - sketch.below) / values_per_step) - 1, _GRID_STEPS
        )
        high_index = max(math.ceil((rank + 2 - sketch.below) / values_per_step) + 1, 0)
        return _QuantileBounds(
            inside=min(
                math.ceil((high_index - low_index + 1) * values_per_step), sketch.inside
            ),
            low=sketch.grid[low_index] if low_index >= 0 else self.low,
            high=sketch.grid[high_index] if high_index <= _GRID_STEPS else self.high,
        )


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    probability: float,
    exact_values: int = MAX_EXACT_VALUES,
    known: Mapping[str, int] | None = None,
) -> dict[str, float | None]:
    """Compute each column's quantile, interpolated at zero-based rank `probability * (n - 1)`.

    Nulls are ignored; an all-null column yields None. `df` is scanned several times, so it
    should be a stored or staged table. Pass precomputed non-null counts as `known` to save
    one scan.
    """
    numeric_df = df.select(
        *(column.cast("double").alias(name) for name, column in columns.items())
    )
    known = known or _collect_aggregates(
        numeric_df, {name: F.count(name) for name in columns}
    )
    bounds_by_column = {
        name: _QuantileBounds(inside=count) for name, count in known.items()
    }
    while columns_to_refine := [
        name for name in columns if bounds_by_column[name].inside > exact_values
    ]:
        sketches = _collect_aggregates(
            numeric_df,
            {
                name: bounds_by_column[name].sketch(col(name))
                for name in columns_to_refine
            },
        )
        for name, sketch in sketches.items():
            bounds_by_column[name] = bounds_by_column[name].narrowed(
                sketch, probability * (known[name] - 1)
            )
    clamped_columns = {
        name: bounds.clamp(col(name)) for name, bounds in bounds_by_column.items()
    }
    return _collect_aggregates(
        numeric_df,
        {name: percentile(clamped_columns[name], probability) for name in columns},
    )


def exact_quantile(
    df: DataFrame, column: Column, probability: float, known: int | None = None
) -> float | None:
    """Compute the exact quantile of a single column. See `exact_quantiles`."""
    counts = None if known is None else {"value": known}
    return exact_quantiles(df, {"value": column}, probability, known=counts)["value"]


def exact_medians(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute each column's median, averaging the two middle values when the count is even."""
    return exact_quantiles(df, columns, 0.5)


def _collect_aggregates(df: DataFrame, aggregates: Mapping[str, Column]) -> dict:
    return (
        df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
