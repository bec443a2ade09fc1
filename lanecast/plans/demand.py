"""Queries for demand series, demand features and baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.columns import SERIES
from lanecast.functions.numeric import round_half_even
from lanecast.models.demand import TrailingAverageBaseline
from lanecast.operators import demand, demand_features, series
from lanecast.operators.capacity import SERVICE_LEVEL, plan_capacity
from lanecast.operators.demand import TOP_SERIES_COUNT, Panel
from lanecast.operators.demand_features import WARM_UP_DAYS
from lanecast.operators.encoding import build_dictionary
from lanecast.operators.forecast import explode_forecast_days
from lanecast.operators.lines import build_delivered_lines
from lanecast.plans.analysis import baseline_demand, build_top_series_panel
from lanecast.plans.staging import read_delivered, stage_daily_demand
from lanecast.workspace import stage


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivered units, revenue and freight by purchase date, category and customer state.

    Each (category, state) pair is a series, also called a lane. Days without sales have no row.
    """
    return demand.sum_daily_demand(build_delivered_lines(read_delivered(spark, folder)))


def top_series(
    spark: SparkSession, folder: str, count: int = TOP_SERIES_COUNT
) -> DataFrame:
    """Return the top `count` series (72 by default) by sales over the last six months.

    Most series are too sparse to learn from, so the standard build models only these.
    """
    return demand.select_top_series(_load_daily_demand(spark, folder), count)


def demand_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense daily panel of all series, filling missing days with zero sales and carried-over prices.

    Zero-sales days are valid observations, and a seven-row lag equals one week only on a dense calendar.
    """
    return _load_demand_panel(spark, folder).rows()


def selected_demand_panel(
    spark: SparkSession, folder: str, count: int = TOP_SERIES_COUNT
) -> DataFrame:
    """Return the dense daily panel for the top series, limited to their combined date range.

    The standard build trains its demand model on this panel.
    """
    return build_top_series_panel(_load_daily_demand(spark, folder), count).rows()


def demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return lag and rolling window features for each series and day.

    All features exclude the current day to prevent target leakage.
    """
    features = demand_features.with_window_features(_load_demand_panel(spark, folder))
    return features.select(
        "series_id", "date", "units_sold", *demand_features.WINDOW_FEATURES
    )


def demand_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand model's 18 features, target and split for each series and day.

    The first 28 days are the window warm-up period and are dropped. The last 28 are the holdout set.
    """
    panel = _load_demand_panel(spark, folder)
    return demand_features.build_demand_matrix(
        panel, build_dictionary(panel.daily, SERIES)
    )


def recent_demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' demand level, volatility and revenue over the last 56 days.

    Exposure scoring measures forecast growth relative to this demand level.
    """
    return series.summarise_series(_load_demand_panel(spark, folder)).select(
        *SERIES, *series.RECENT_COLUMNS
    )


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,095 daily category totals, for charting alongside the forecast.

    The limit applies to rows, not days.
    """
    panel = _load_demand_panel(spark, folder)
    return demand.latest_category_totals(
        panel, since=panel.day_after_first(WARM_UP_DAYS)
    )


def forecast_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' initial forecast state: its last 28 days, typical price and freight ratio.

    This single row per series contains all the history a forecast needs.
    """
    return series.build_forecast_seeds(_load_demand_panel(spark, folder)).select(
        *SERIES, *series.SEED_COLUMNS
    )


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 28 days of units, revenue and freight for each series.

    Each daily prediction blends the trailing 28-day mean, the trailing 7-day mean and the 7-day lag,
    and is then fed back as history for subsequent days.
    """
    return baseline_demand(spark, folder).forecast


def lane_capacity_plan(
    spark: SparkSession, folder: str, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Compute the units to reserve per lane over the next 28 days, for the `reserve_capacity` action.

    The result is the baseline forecast plus a safety margin. The forecast is backtested from every
    past day, and the margin covers actual sales in `service_level` (95% by default) of the backtests.
    """
    weights = TrailingAverageBaseline().horizon_weights(spark)
    return plan_capacity(_load_demand_panel(spark, folder), weights, service_level)


def seller_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 28 days of units per seller, for seller-level capacity planning.

    Each order line is attributed to its own seller rather than to the order's first seller.
    """
    lines = build_delivered_lines(read_delivered(spark, folder))
    seller_demand = stage(demand.sum_seller_demand(lines), "seller-demand")
    last_day = Panel.spanning(seller_demand, "seller_id").last_day
    seeds = series.trailing_units(seller_demand, ["seller_id"], last_day, WARM_UP_DAYS)
    forecast = explode_forecast_days(
        TrailingAverageBaseline().forecast(seeds), "seller_id"
    )
    return forecast.select(
        "seller_id",
        "date",
        round_half_even(col("prediction"), 2).alias("forecast_units"),
    )


def _load_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return stage_daily_demand(read_delivered(spark, folder))


def _load_demand_panel(spark: SparkSession, folder: str) -> Panel:
    return Panel.spanning(_load_daily_demand(spark, folder))
