"""Calendar, lag and rolling-window features for the demand model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofyear,
    lag,
    lit,
    month,
    stddev_samp,
    weekday,
    when,
)

from lanecast.columns import SERIES
from lanecast.functions.numeric import fill_non_finite, safe_ratio
from lanecast.functions.times import weekend_flag
from lanecast.operators.demand import Panel, series_window
from lanecast.operators.encoding import with_codes
from lanecast.operators.splits import split_label

LAGS = (7, 14, 28)
# Days of history needed before all features are available: the longest lag or window.
WARM_UP_DAYS = 28
HOLDOUT_DAYS = 28

WINDOW_FEATURES = (
    *(f"lag_{days}" for days in LAGS),
    "rolling_mean_7",
    "rolling_mean_28",
    "rolling_std_28",
    "rolling_revenue_28",
    "rolling_freight_28",
    "freight_ratio_28",
)
CALENDAR_FEATURES = (
    "day_of_week",
    "month",
    "day_of_year",
    "is_weekend",
    "series_age_days",
)
DEMAND_FEATURES = (
    "avg_price",
    *CALENDAR_FEATURES,
    *WINDOW_FEATURES,
    *(f"{column}_code" for column in SERIES),
)
# Only features based on monetary sums can overflow.
MONEY_FEATURES = (
    "avg_price",
    "rolling_revenue_28",
    "rolling_freight_28",
    "freight_ratio_28",
)


def calendar_features(day: Column, first_day: Column) -> dict[str, Column]:
    feature_exprs = (
        weekday(day),
        month(day),
        dayofyear(day),
        weekend_flag(day),
        datediff(day, first_day),
    )
    return dict(zip(CALENDAR_FEATURES, feature_exprs))


def with_window_features(panel: Panel, since: date | None = None) -> DataFrame:
    """Add `WINDOW_FEATURES` to the panel. Windows exclude the current day and are null until full.

    With `since`, earlier dates are dropped, and only the history the windows need is generated.
    """
    since = since or panel.first_day
    window = series_window()

    def rolling_agg(days: int, aggregate: Column) -> Column:
        has_full_window = col("date") >= panel.day_after_first(days)
        return when(has_full_window, aggregate.over(window.rowsBetween(-days, -1)))

    windowed = panel.rows(since - timedelta(WARM_UP_DAYS)).withColumns(
        {
            **{f"lag_{days}": lag("units_sold", days).over(window) for days in LAGS},
            "rolling_mean_7": rolling_agg(7, F.sum("units_sold")) / 7,
            "rolling_mean_28": rolling_agg(28, F.sum("units_sold")) / 28,
            "rolling_std_28": rolling_agg(28, stddev_samp("units_sold")),
            "rolling_revenue_28": rolling_agg(28, F.sum("revenue")),
            "rolling_freight_28": rolling_agg(28, F.sum("freight_value")),
        }
    )
    freight_ratio = safe_ratio(col("rolling_freight_28"), col("rolling_revenue_28"))
    return windowed.filter(col("date") >= since).withColumn(
        "freight_ratio_28", freight_ratio
    )


def count_history_days(panel: Panel) -> int:
    """Return the number of days after the warm-up period."""
    return max(panel.days - WARM_UP_DAYS, 0)


def build_history(panel: Panel, last_days: int | None = None) -> DataFrame:
    """Return post-warm-up rows with window features and `split`, limited to `last_days` if set."""
    days = (
        count_history_days(panel)
        if last_days is None
        else min(last_days, count_history_days(panel))
    )
    is_train = col("date") < panel.start_of_last(HOLDOUT_DAYS)
    features = with_window_features(panel, since=panel.start_of_last(days))
    return features.withColumn("split", split_label(is_train))


def build_demand_matrix(panel: Panel, dictionary: DataFrame) -> DataFrame:
    """Build the feature matrix from the history: finite `DEMAND_FEATURES`, target and split."""
    features = with_codes(build_history(panel), dictionary, SERIES).withColumns(
        {
            **calendar_features(col("date"), lit(panel.first_day)),
            **{name: fill_non_finite(col(name), 0.0) for name in MONEY_FEATURES},
        }
    )
    return features.select("series_id", "date", *DEMAND_FEATURES, "units_sold", "split")
