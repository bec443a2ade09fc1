"""One row per demand series, with recent sales statistics and the initial forecast state (seed).

The dense panel is never materialized. Prices are weighted by the number of days they are
forward-filled, and only the most recent days are zero-filled, in short arrays. Cost therefore
scales with the days that have sales, not the date range, which one outlier can extend by centuries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    first,
    greatest,
    last,
    lit,
    map_from_entries,
    percentile,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lanecast.columns import SERIES
from lanecast.functions.numeric import (
    array_sum,
    clip_lower,
    fill_non_finite,
    safe_ratio,
    sum_squared_deviations,
    tail_mean,
)
from lanecast.operators.demand import DAILY_AMOUNTS, Panel, series_window
from lanecast.operators.demand_features import WARM_UP_DAYS, count_history_days

RECENT_DAYS = 56
FREIGHT_SHARE_DAYS = 90

RECENT_COLUMNS = (
    "avg_recent_units",
    "demand_volatility",
    "avg_price",
    "recent_revenue_56d",
)
# Array columns of a forecast seed that hold the most recent `DAILY_AMOUNTS`.
SEED_ARRAYS = ("units", "revenues", "freights")
SEED_COLUMNS = ("first_date", "last_date", *SEED_ARRAYS, "price", "freight_ratio")

_RETAINED_DAYS = FREIGHT_SHARE_DAYS + WARM_UP_DAYS


def summarise_series(panel: Panel) -> DataFrame:
    """Return one row per series with `RECENT_COLUMNS` and `SEED_COLUMNS`.

    The result is empty if the panel does not extend beyond the warm-up period.
    """
    history_days = max(count_history_days(panel), 1)
    recent_days = min(history_days, RECENT_DAYS)
    recent_units, recent_revenues = (
        F.slice(name, -recent_days, recent_days) for name in ("units", "revenues")
    )
    sum_of_squares = sum_squared_deviations(recent_units, col("avg_recent_units"))
    means = {
        "avg_recent_units": tail_mean(col("units"), recent_days),
        "avg_price": col("summed_price") / history_days,
        "freight_ratio": _mean_freight_share(min(history_days, FREIGHT_SHARE_DAYS)),
    }

    # Compute the means in a separate projection. In the select below, a lambda would resolve
    # the array names to their truncated aliases instead of the full arrays.
    series_df = (
        _aggregate_series(panel)
        .filter(lit(count_history_days(panel) > 0))
        .withColumns(means)
    )
    return series_df.select(
        *SERIES,
        "avg_recent_units",
        sqrt(try_divide(sum_of_squares, lit(recent_days - 1))).alias(
            "demand_volatility"
        ),
        "avg_price",
        array_sum(recent_revenues).alias("recent_revenue_56d"),
        lit(panel.day_after_first(WARM_UP_DAYS)).alias("first_date"),
        lit(panel.last_day).alias("last_date"),
        *(
            F.slice(name, -WARM_UP_DAYS, WARM_UP_DAYS).alias(name)
            for name in SEED_ARRAYS
        ),
        coalesce("typical_price", lit(1.0)).alias("price"),
        "freight_ratio",
    )


def build_forecast_seeds(panel: Panel) -> DataFrame:
    """Return the series summaries, or no rows if the history is too short to seed a forecast."""
    return summarise_series(panel).filter(
        lit(count_history_days(panel) >= WARM_UP_DAYS)
    )


def trailing_units(
    daily_df: DataFrame, keys: Sequence[str], last_date: date, num_days: int
) -> DataFrame:
    """Return a `units` array per key for the `num_days` days ending on `last_date`, oldest first.

    `daily_df` must have at most one row per key and date. It can be at any grain, such as seller.
    """
    series_df = daily_df.groupBy(*keys).agg(
        _sales_by_age(last_date, num_days, ["units_sold"])
    )
    units = _zero_filled_array("units_sold", num_days)
    return series_df.select(
        *keys, lit(last_date).alias("last_date"), units.alias("units")
    )


def _aggregate_series(panel: Panel) -> DataFrame:
    """Compute each series' recent `SEED_ARRAYS` and the sum and median of its daily prices."""
    history_start = lit(panel.day_after_first(WARM_UP_DAYS))
    span_days = datediff("span_end", greatest("span_start", history_start)) + 1
    price = when(span_days > 0, clip_lower(col("avg_price"), 0))

    # For the median, treat zero prices as missing: forward-fill, then backfill any leading gap.
    nonzero_price = when(price != 0, price)
    expanding_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_price = coalesce(
        last(nonzero_price, ignorenulls=True).over(expanding_window),
        first(nonzero_price, ignorenulls=True).over(full_window),
    )

    by_series = panel.spans().withColumn("bridged", filled_price).groupBy(*SERIES)
    series_df = by_series.agg(
        F.sum(price * span_days).alias("summed_price"),
        percentile("bridged", 0.5, greatest(span_days, lit(0))).alias("typical_price"),
        _sales_by_age(panel.last_day, _RETAINED_DAYS, DAILY_AMOUNTS),
    )
    return series_df.withColumns(
        {
            name: _zero_filled_array(amount_column, _RETAINED_DAYS)
            for name, amount_column in zip(SEED_ARRAYS, DAILY_AMOUNTS)
        }
    )


def _sales_by_age(
    last_date: date, num_days: int, amount_columns: Sequence[str]
) -> Column:
    """Aggregate the last `num_days` days into `sales`, a map of age in days to `amount_columns`."""
    age = datediff(lit(last_date), "date")
    entry = when(age.between(0, num_days - 1), struct(age, struct(*amount_columns)))
    return map_from_entries(collect_list(entry)).alias("sales")


def _zero_filled_array(amount_column: str, num_days: int) -> Column:
    """Return one `sales` amount for the last `num_days` days, oldest first, zero-filling gaps."""
    ages = sequence(lit(num_days - 1), lit(0))
    return transform(
        ages, lambda age: coalesce(col("sales")[age][amount_column], lit(0.0))
    )


def _mean_freight_share(num_days: int) -> Column:
    """Average the rolling freight-to-revenue ratio over the last `num_days` days.

    Each day's ratio covers the four weeks before that day.
    """

    def compute_freight_ratio(age: Column) -> Column:
        start = _RETAINED_DAYS - WARM_UP_DAYS - age
        freight, revenue = (
            array_sum(F.slice(name, start, WARM_UP_DAYS))
            for name in ("freights", "revenues")
        )
        return safe_ratio(freight, revenue)

    ratios = transform(sequence(lit(num_days - 1), lit(0)), compute_freight_ratio)
    return (
        array_sum(transform(ratios, lambda ratio: fill_non_finite(ratio, 0.0)))
        / num_days
    )
