"""Tests for demand panels, window features and the recursive forecast.

Expected values are computed by hand or by brute force.
"""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from lanecast.columns import SERIES
from lanecast.models.demand import TrailingAverageBaseline
from lanecast.operators import demand, demand_features, forecast, series
from lanecast.operators.demand import Panel
from tests.comparing import assert_same_rows, to_dict, sorted_rows
from tests.made_up import table

DAY_ZERO = date(2024, 1, 1)


def daily(spark, *sales):
    """Build daily demand from (category, day, units, price) tuples. Freight is 10% of revenue."""
    key_schema = "series_id string, date date, category string, state_id string"
    measure_schema = (
        "units_sold long, revenue double, freight_value double, avg_price double"
    )
    rows = [
        (
            f"{category}::AA",
            DAY_ZERO + timedelta(day),
            category,
            "AA",
            n,
            n * price,
            n * price / 10,
            price,
        )
        for category, day, n, price in sales
    ]
    return table(spark, f"{key_schema}, {measure_schema}", rows)


def with_zero_codes(seeds):
    return seeds.withColumns({f"{column}_code": lit(0) for column in SERIES})


def test_lookback_includes_180th_day_before_latest_date(spark):
    sales_df = daily(
        spark, ("old", 0, 50, 1.0), ("edge", 1, 9, 1.0), ("new", 181, 9, 2.0)
    )
    assert to_dict(demand.select_top_series(sales_df), "category", "position") == {
        "new": 1,
        "edge": 2,
    }


def test_missing_days_get_zero_units_and_price_filled_within_series(spark):
    sales = [("a", 1, 1, 10.0), ("a", 3, 1, 20.0), ("b", 0, 1, -5.0), ("b", 4, 1, 7.0)]
    panel = Panel.spanning(daily(spark, *sales))
    rows = sorted_rows(panel.rows(), "category", "date", "units_sold", "avg_price")
    assert [row[2] for row in rows] == [0, 1, 0, 1, 0] + [1, 0, 0, 0, 1]
    assert [row[3] for row in rows] == [10, 10, 10, 20, 20] + [0, 0, 0, 0, 7]


def test_window_features_exclude_current_day_and_start_after_warm_up(spark):
    panel = Panel.spanning(
        daily(spark, *(("a", day, day + 1, 1.0) for day in range(30)))
    )
    first, _ = demand_features.build_history(panel).orderBy("date").collect()
    assert (first.units_sold, first.lag_7, first.lag_14, first.lag_28) == (
        29,
        22,
        15,
        1,
    )
    assert (first.rolling_mean_7, first.rolling_mean_28) == (25, 14.5)
    assert first.rolling_std_28 == pytest.approx(statistics.stdev(range(1, 29)))
    assert first.freight_ratio_28 == pytest.approx(0.1)


def test_features_are_exactly_zero_for_window_without_sales(spark):
    sales_df = daily(spark, ("a", 0, 3, 0.1), ("a", 1, 7, 1e9 / 3), ("a", 40, 1, 1.0))
    last = (
        demand_features.with_window_features(Panel.spanning(sales_df))
        .orderBy(desc("date"))
        .first()
    )
    assert {last[name] for name in demand_features.WINDOW_FEATURES} == {0}


def test_median_price_treats_zeros_as_missing(spark):
    sales_with_zero_prices = [
        ("a", 0, 1, 99.0),
        ("a", 20, 1, 0.0),
        ("a", 40, 1, 4.0),
        ("a", 41, 1, 0.0),
    ]
    sales_df = daily(
        spark, *sales_with_zero_prices, ("a", 58, 1, 8.0), ("free", 59, 1, 0.0)
    )
    prices = to_dict(
        series.build_forecast_seeds(Panel.spanning(sales_df)), "category", "price"
    )
    assert prices == {"a": 4, "free": 1}


@pytest.mark.parametrize(("days", "seeded"), [(55, 0), (56, 1)])
def test_forecast_requires_four_weeks_of_history_after_warm_up(spark, days, seeded):
    panel = Panel.spanning(daily(spark, ("a", 0, 1, 1.0), ("a", days - 1, 1, 1.0)))
    assert series.build_forecast_seeds(panel).count() == seeded
    assert (
        forecast.backtest(panel, TrailingAverageBaseline().forecast).count()
        == 28 * seeded
    )


@pytest.mark.parametrize("days", [56, 70, 118, 200])
def test_series_summaries_match_dense_panel_aggregates(spark, days):
    rng = random.Random(days)
    sales = [
        (category, day, rng.randrange(4), rng.choice([0.0, -2.0, rng.uniform(1, 9)]))
        for category, count in {"busy": 50, "rare": 3, "once": 1}.items()
        for day in rng.sample(range(days), count)
    ]
    panel = Panel.spanning(
        daily(spark, *sales, ("gone", 0, 1, 5.0), ("new", days - 1, 1, 5.0))
    )
    history_by_category = (
        demand_features.build_history(panel)
        .orderBy("date")
        .toPandas()
        .groupby("category")
    )

    summaries = series.summarise_series(panel).collect()

    assert len(summaries) == 5
    for summary in summaries:
        history = history_by_category.get_group(summary.category)
        filled_prices = (
            history.avg_price.where(history.avg_price != 0).ffill().bfill().fillna(1)
        )
        expected = {
            "avg_recent_units": history.units_sold.tail(56).mean(),
            "demand_volatility": history.units_sold.tail(56).std(),
            "avg_price": history.avg_price.mean(),
            "price": filled_prices.median(),
            "freight_ratio": history.freight_ratio_28.tail(90).mean(),
        }
        assert {name: summary[name] for name in expected} == pytest.approx(expected)
        assert summary.revenues == list(history.revenue.tail(28))


def test_constant_history_yields_constant_forecast(spark):
    seeds = series.build_forecast_seeds(
        Panel.spanning(daily(spark, *(("a", day, 4, 10.0) for day in range(60))))
    )
    forecast_df = forecast.build_forecast_output(
        TrailingAverageBaseline().forecast(seeds)
    )
    assert sorted_rows(forecast_df, "date", *forecast.FORECAST_AMOUNTS) == [
        (DAY_ZERO + timedelta(day), 4, 40, 4) for day in range(60, 88)
    ]


def test_single_pass_baseline_matches_recursive_forecast(spark):
    steps = {"a": 3, "b": 7}
    sales = [
        (category, day, day * steps[category] % 11, 3.0)
        for category in steps
        for day in range(70)
    ]
    seeds = with_zero_codes(
        series.build_forecast_seeds(Panel.spanning(daily(spark, *sales)))
    )
    model = TrailingAverageBaseline()
    assert_same_rows(
        forecast.forecast_recursively(seeds, model.predict), model.forecast(seeds)
    )


@pytest.mark.parametrize("consistent", [False, True])
def test_recursive_forecast_updates_features_from_prior_predictions(spark, consistent):
    stddev_fn, first_day = (
        (statistics.stdev, 0) if consistent else (statistics.pstdev, 28)
    )
    units = [float(day * 5 % 9) for day in range(70)]
    panel = Panel.spanning(
        daily(spark, *(("a", day, int(n), 3.0) for day, n in enumerate(units)))
    )
    feature_names = demand_features.DEMAND_FEATURES[:-3]
    weights = [
        0.1,
        -1.5,
        0.2,
        0.01,
        1.0,
        0.02,
        0.3,
        -0.2,
        0.1,
        0.2,
        0.1,
        0.5,
        0.002,
        -0.03,
        2.0,
    ]

    for day in range(70, 98):
        target_date = DAY_ZERO + timedelta(day)
        units_28d = units[-28:]
        features = [
            *(
                3.0,
                target_date.weekday(),
                target_date.month,
                target_date.timetuple().tm_yday,
                target_date.weekday() > 4,
            ),
            *(day - first_day, units[-7], units[-14], units[-28]),
            *(
                statistics.mean(units[-7:]),
                statistics.mean(units_28d),
                stddev_fn(units_28d),
            ),
            *(3 * sum(units_28d), 0.3 * sum(units_28d), 0.1),
        ]
        units.append(
            max(0.0, sum(w * value for w, value in zip(weights, features, strict=True)))
        )

    def predict(df):
        weighted_features = (
            weight * col(name) for weight, name in zip(weights, feature_names)
        )
        return df.withColumn("prediction", sum(weighted_features))

    seeds = with_zero_codes(series.build_forecast_seeds(panel))
    actual = forecast.forecast_recursively(
        seeds, predict, consistent_features=consistent
    ).first()
    assert 0 in units[70:]
    assert actual.future_units == pytest.approx(units[70:])
