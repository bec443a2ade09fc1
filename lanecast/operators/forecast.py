"""Recursive multi-step forecasting, where each day's prediction is an input for the next day.

Each series is one row with its recent history in short arrays. All series advance with one
projection per day, so the recursion needs no shuffle. A forecaster adds the `future_units` array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    element_at,
    lit,
    posexplode,
    sqrt,
    struct,
)

from lanecast.columns import SERIES
from lanecast.functions.numeric import (
    array_sum,
    clip_lower,
    safe_ratio,
    round_half_even,
    sum_squared_deviations,
    tail_mean,
)
from lanecast.operators.demand import Panel
from lanecast.operators.demand_features import LAGS, WARM_UP_DAYS, calendar_features
from lanecast.operators.evaluation import absolute_error, percentage_error
from lanecast.operators.series import build_forecast_seeds, trailing_units
from lanecast.workspace import stage

HORIZON_DAYS = 28

FORECAST_AMOUNTS = ("forecast_units", "forecast_revenue", "forecast_freight")
FORECAST_ORDER = ("series_id", "date")

# Query planning time grows superlinearly with chained days, so truncate lineage at this interval.
_DAYS_PER_STAGE = 7

Forecaster = Callable[[DataFrame], DataFrame]


def forecast_recursively(
    encoded_seeds: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    horizon: int = HORIZON_DAYS,
    consistent_features: bool = False,
) -> DataFrame:
    """Add `future_units` by forecasting one day at a time.

    `predict` can be any function that adds a `prediction` column to the demand features.

    By default, two features differ from training: the rolling standard deviation uses the
    population formula, and series age starts at the end of the warm-up period. Set
    `consistent_features` to match the training definitions.
    """
    code_cols = [f"{column}_code" for column in SERIES]
    state = encoded_seeds.select(
        struct(*encoded_seeds.columns).alias("seed"),
        date_add("last_date", 1).alias("date"),
        "units",
        "revenues",
        "freights",
        *code_cols,
    )
    features = [
        expr.alias(name)
        for name, expr in _next_day_features(consistent_features).items()
    ]
    units = clip_lower(col("prediction"), 0)
    revenue = units * col("seed.price")
    next_state = [
        "seed",
        date_add("date", 1).alias("date"),
        array_append("units", units).alias("units"),
        array_append("revenues", revenue).alias("revenues"),
        array_append("freights", revenue * col("seed.freight_ratio")).alias("freights"),
        *code_cols,
    ]
    for day in range(horizon):
        if day and day % _DAYS_PER_STAGE == 0:
            state = stage(state, "forecast-state")
        state = predict(state.select("*", *features)).select(*next_state)
    return state.select(
        "seed.*", F.slice("units", -horizon, horizon).alias("future_units")
    )


def explode_forecast_days(forecasts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `future_units` into rows of `horizon_day` (1-based), `date` and `prediction`."""
    daily = forecasts.select(
        *keep_cols,
        "last_date",
        posexplode("future_units").alias("_index", "prediction"),
    )
    horizon_day = col("_index") + 1
    day = date_add("last_date", horizon_day)
    return daily.select(
        *keep_cols, horizon_day.alias("horizon_day"), day.alias("date"), "prediction"
    )


def build_forecast_output(forecasts: DataFrame) -> DataFrame:
    """Build the published forecast table of units, revenue and freight per series and day."""
    units = col("prediction")
    revenue = units * col("price")
    return explode_forecast_days(forecasts, *SERIES, "price", "freight_ratio").select(
        "date",
        "series_id",
        "category",
        col("state_id").alias("store_id"),
        "state_id",
        round_half_even(units, 2).alias("forecast_units"),
        round_half_even(revenue, 2).alias("forecast_revenue"),
        round_half_even(revenue * col("freight_ratio"), 2).alias("forecast_freight"),
        round_half_even(col("price"), 2).alias("avg_price"),
    )


def sum_over_horizon(forecast: DataFrame) -> DataFrame:
    """Sum each series' published daily values over the forecast horizon."""
    return forecast.groupBy("series_id", "category", "store_id", "state_id").agg(
        *(
            round_half_even(F.sum(name), 2).alias(f"{name}_28d")
            for name in FORECAST_AMOUNTS
        )
    )


def backtest(panel: Panel, forecaster: Forecaster) -> DataFrame:
    """Forecast the panel's last 28 days from the prior 28 days' units and compute the errors."""
    return errors_by_horizon(forecaster(_hold_out_last_days(panel)))


def backtest_from_seeds(panel: Panel, forecaster: Forecaster) -> DataFrame:
    """Backtest a forecaster that needs full seed rows, built as of 28 days before the panel ends.

    A series with no sales by that cutoff has no seed and is evaluated with a forecast of 0.
    """
    forecasts = forecaster(build_forecast_seeds(panel.without_last(HORIZON_DAYS)))
    joined = _hold_out_last_days(panel).join(
        forecasts.select("series_id", "future_units"), "series_id", "left"
    )
    filled_units = coalesce("future_units", array_repeat(lit(0.0), HORIZON_DAYS))
    return errors_by_horizon(joined.withColumn("future_units", filled_units))


def validate_backtest_history(panel: Panel) -> None:
    """Raise `ValueError` if the panel is too short to build seeds 28 days before its end."""
    min_days = 2 * WARM_UP_DAYS + HORIZON_DAYS
    if panel.days < min_days:
        raise ValueError(
            f"The backtest needs {min_days} days of history, but there are {panel.days}"
        )


def errors_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute totals and mean errors of `future_units` against `withheld` per horizon day."""
    actual = element_at("withheld", col("horizon_day"))
    predicted = col("prediction")
    by_horizon = explode_forecast_days(forecasts, "withheld").groupBy(
        "horizon_day", "date"
    )
    return by_horizon.agg(
        count("*").alias("series_count"),
        F.sum(actual.cast("long")).alias("actual_units"),
        F.sum(predicted).alias("forecast_units"),
        avg(absolute_error(actual, predicted)).alias("mae"),
        avg(percentage_error(actual, predicted)).alias("mape"),
    )


def _hold_out_last_days(panel: Panel) -> DataFrame:
    window_days = WARM_UP_DAYS + HORIZON_DAYS
    history = trailing_units(panel.daily, ["series_id"], panel.last_day, window_days)
    return history.filter(lit(panel.days >= window_days)).select(
        "series_id",
        date_sub("last_date", HORIZON_DAYS).alias("last_date"),
        F.slice("units", 1, WARM_UP_DAYS).alias("units"),
        F.slice("units", WARM_UP_DAYS + 1, HORIZON_DAYS).alias("withheld"),
    )


def _next_day_features(consistent_features: bool) -> dict[str, Column]:
    """Build the demand features for `date` from history arrays ending on the previous day."""
    units = col("units")
    units_28d, revenue_28d, freight_28d = (
        F.slice(name, -28, 28) for name in ("units", "revenues", "freights")
    )
    sum_of_squares = sum_squared_deviations(units_28d, col("rolling_mean_28"))
    first_day = date_sub("seed.first_date", WARM_UP_DAYS if consistent_features else 0)
    return {
        "avg_price": col("seed.price"),
        **calendar_features(col("date"), first_day),
        **{f"lag_{days}": element_at(units, -days) for days in LAGS},
        "rolling_mean_7": tail_mean(units, 7),
        "rolling_mean_28": tail_mean(units, 28),
        "rolling_std_28": sqrt(sum_of_squares / (27 if consistent_features else 28)),
        "rolling_revenue_28": array_sum(revenue_28d),
        "rolling_freight_28": array_sum(freight_28d),
        "freight_ratio_28": safe_ratio(
            col("rolling_freight_28"), col("rolling_revenue_28")
        ),
    }
