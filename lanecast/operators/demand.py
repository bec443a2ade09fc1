"""Daily demand per series, and the gap-filled panel built from it.

Order lines are aggregated to one row per series and day before any window function runs. Window
partition size is therefore bounded by the date range, regardless of skew in category or state.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from lanecast.columns import CATEGORY, SERIES
from lanecast.functions.numeric import clip_lower, round_half_even
from lanecast.operators.ranking import sort_keys, top_n

TOP_SERIES_COUNT = 72
LOOKBACK_DAYS = 180
CATEGORY_HISTORY_ROWS = 1_095

_PANEL_ROWS_PER_TASK = 2_000_000

DEMAND_INPUTS = (
    "purchase_date",
    CATEGORY,
    "customer_state",
    "order_item_id",
    "price",
    "freight_value",
)
DAILY_KEY = ("series_id", "date", "category", "state_id")
DAILY_AMOUNTS = ("units_sold", "revenue", "freight_value")


def aggregate_by_day(
    lines: DataFrame,
    monetary_aggs: Sequence[Column],
    extra_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute units sold, line count and `monetary_aggs` per series and day."""
    by_day = lines.groupBy(
        col("purchase_date").alias("date"),
        col(CATEGORY).alias("category"),
        col("customer_state").alias("state_id"),
        *extra_keys,
    )
    daily_totals = by_day.agg(
        count("order_item_id").alias("units_sold"),
        count("*").alias("line_count"),
        *monetary_aggs,
    )
    series_id = concat("category", lit("::"), "state_id")
    return daily_totals.select(series_id.alias("series_id"), "*")


def with_mean_price(daily_totals: DataFrame) -> DataFrame:
    """Select the daily demand output columns, replacing the line count with the mean price."""
    avg_price = col("revenue") / col("line_count")
    return daily_totals.select(*DAILY_KEY, *DAILY_AMOUNTS, avg_price.alias("avg_price"))


def sum_daily_demand(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by series and day. A null `order_item_id` does not count as a unit."""
    monetary_aggs = F.sum("price").alias("revenue"), F.sum("freight_value").alias(
        "freight_value"
    )
    return with_mean_price(aggregate_by_day(lines, monetary_aggs))


def sum_seller_demand(lines: DataFrame) -> DataFrame:
    """Count units sold per seller and day, attributing each order line to its own seller."""
    by_day = lines.groupBy("seller_id", col("purchase_date").alias("date"))
    return by_day.agg(count("order_item_id").alias("units_sold"))


def select_top_series(
    daily: DataFrame, limit: int = TOP_SERIES_COUNT, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the top `limit` series by units sold on the last date and prior `lookback_days`."""
    since = date_sub(daily.agg(F.max("date")).scalar(), lookback_days)
    recent = daily.filter(col("date") >= since).groupBy(*SERIES)
    totals = recent.agg(
        F.sum("units_sold").alias("recent_units"),
        round_half_even(F.sum("revenue"), 2).alias("recent_revenue"),
    )
    return top_n(totals, ["-recent_units", "-recent_revenue", "series_id"], limit)


def filter_to_top_series(daily: DataFrame, limit: int = TOP_SERIES_COUNT) -> DataFrame:
    """Return the full history of the top `limit` series."""
    return daily.join(select_top_series(daily, limit), "series_id", "left_semi")


def series_window() -> WindowSpec:
    """Return the window spec used by all series operators, so that they share a single shuffle."""
    return Window.partitionBy("series_id").orderBy("date")


@dataclass(frozen=True)
class Panel:
    """Daily demand over a date range shared by all series."""

    daily: DataFrame
    first_day: date
    days: int
    series_estimate: int = 0

    @classmethod
    def spanning(cls, daily: DataFrame, key: str = "series_id") -> Panel:
        """Build a panel covering the full date range of the staged `daily` rows."""
        aggs = F.min("date"), F.max("date"), approx_count_distinct(key)
        min_date, max_date, series_estimate = daily.agg(*aggs).first()
        if min_date is None:
            return cls(daily, date(1970, 1, 1), 0)
        return cls(daily, min_date, (max_date - min_date).days + 1, series_estimate)

    @property
    def last_day(self) -> date:
        return self.start_of_last(1)

    def day_after_first(self, days: int) -> date:
        """Return the date `days` days after the start of the panel."""
        return self.first_day + timedelta(days)

    def start_of_last(self, days: int) -> date:
        """Return the start date of the panel's last `days` days."""
        return self.first_day + timedelta(self.days - days)

    def without_last(self, days: int) -> Panel:
        """Return the panel with its last `days` days removed."""
        truncated = self.daily.filter(col("date") < self.start_of_last(days))
        return replace(self, daily=truncated, days=max(self.days - days, 0))

    def spans(self) -> DataFrame:
        """Return days with sales, each with its price's effective range, `span_start` to `span_end`.

        Each range ends the day before the series' next sale, and the first extends back to the
        start of the panel, so the ranges of a series cover every date exactly once.
        """
        window = series_window()
        is_first = lag("date").over(window).isNull()
        start = when(is_first, self.first_day).otherwise(col("date"))
        end = coalesce(date_sub(lead("date").over(window), 1), lit(self.last_day))
        # An explicit partition count keeps the sparse rows distributed before they are exploded.
        parallelism = self.daily.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(self.series_estimate * self.days / _PANEL_ROWS_PER_TASK),
            parallelism,
        )
        repartitioned = self.daily.repartition(num_partitions, "series_id")
        return repartitioned.withColumns({"span_start": start, "span_end": end})

    def rows(self, since: date | None = None) -> DataFrame:
        """Return one row per series and day, zero-filling sales and forward-filling prices.

        Dates are generated by exploding `spans`, which avoids a join with a calendar table.
        """
        since = since or self.first_day
        start = greatest("span_start", lit(since))
        end = col("span_end")
        epoch_days = sequence(unix_date(start), unix_date(end))
        exploded = (
            self.spans().filter(end >= since).withColumn("_day", explode(epoch_days))
        )
        day = date_from_unix_date("_day")
        has_sales = day == col("date")
        return exploded.select(
            "series_id",
            day.alias("date"),
            "category",
            "state_id",
            *(
                when(has_sales, col(name)).otherwise(0).alias(name)
                for name in DAILY_AMOUNTS
            ),
            clip_lower(col("avg_price"), 0).alias("avg_price"),
        )


def latest_category_totals(
    panel: Panel, since: date, limit: int = CATEGORY_HISTORY_ROWS
) -> DataFrame:
    """Return the latest `limit` totals by date and category, gap-filling only the dates needed."""
    category_count = panel.daily.select("category").distinct().count()
    days = math.ceil(limit / max(category_count, 1))
    history = panel.rows(since=max(since, panel.start_of_last(days)))
    totals = history.groupBy("date", "category").agg(
        F.sum("units_sold").alias("units_sold")
    )
    return totals.orderBy(*sort_keys(["-date", "-category"])).limit(limit)
