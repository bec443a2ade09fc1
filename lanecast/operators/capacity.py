"""Capacity planning per lane: forecast demand plus safety stock based on past forecast errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, percentile, when

from lanecast.columns import SERIES
from lanecast.operators.demand import Panel, series_window
from lanecast.operators.forecast import HORIZON_DAYS

SERVICE_LEVEL = 0.95


def plan_capacity(
    panel: Panel, weights: Sequence[float], service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Return the `origins` count, `expected_units`, `safety_units` and `reserve_units` per series.

    `outlook` is the forecast total for the next 28 days: the units sold on the current and
    preceding days, weighted by `weights`. A forecast origin is a day whose full lookback and
    horizon are in the panel, and its shortfall is actual minus forecast units. Safety stock is the
    exact `service_level` quantile of a series' shortfalls, floored at 0. A panel with no origins
    returns no rows. Each window partition or group has one row per day, regardless of sales volume.
    """
    window = series_window()
    forecast_units = sum(
        w * F.lag("units_sold", lag).over(window) for lag, w in enumerate(weights)
    )
    actual_units = F.sum("units_sold").over(window.rowsBetween(1, HORIZON_DAYS))
    has_full_horizon = col("date") < panel.start_of_last(HORIZON_DAYS)
    backtest_columns = {
        "outlook": forecast_units,
        "sold_next": when(has_full_horizon, actual_units),
    }
    backtest = panel.rows().withColumns(backtest_columns)

    shortfall = col("sold_next") - col("outlook")
    lanes = backtest.groupBy(*SERIES).agg(
        count(shortfall).alias("origins"),
        max_by("outlook", "date").alias("expected_units"),
        greatest(percentile(shortfall, service_level), lit(0.0)).alias("safety_units"),
    )
    reserve_units = col("expected_units") + col("safety_units")
    return lanes.filter(col("origins") > 0).withColumn("reserve_units", reserve_units)
