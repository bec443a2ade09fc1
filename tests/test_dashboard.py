"""Tests for the dashboard tables, using three synthetic lanes and hand-computed expected values."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from lanecast.columns import CATEGORY, PROBABILITY
from lanecast.operators import scenarios, scorecards, slicing
from lanecast.operators.kpis import summarise_kpis
from tests.comparing import sorted_rows
from tests.made_up import table

BASE, SPIKE = "Base Case", "Demand Spike +15%"
FIRST, SECOND = date(2024, 5, 1), date(2024, 5, 2)
TOYS_A = ("toys::A", "toys", "A")
TOYS_B = ("toys::B", "toys", "B")
TEA_A = ("tea::A", "tea", "A")
LANE_SCHEMA = "series_id string, category string, state_id string"
SCORECARD_SCHEMA = "orders long, avg_delivery_risk_score double, late_delivery_rate double, total_revenue double"


@pytest.fixture(scope="module")
def build(spark) -> SimpleNamespace:
    return SimpleNamespace(
        forecast=table(
            spark,
            f"{LANE_SCHEMA}, date date, forecast_units double, forecast_revenue double",
            [
                *[(*TOYS_A, FIRST, 1.25, 10), (*TOYS_A, SECOND, 2.75, 30)],
                *[(*TOYS_B, FIRST, 0.5, 5), (*TOYS_B, SECOND, 0.5, 5)],
                *[(*TEA_A, FIRST, 5, 20), (*TEA_A, SECOND, 0, 0)],
            ],
        ),
        exposure=table(
            spark,
            f"{LANE_SCHEMA}, forecast_units_28d double, forecast_revenue_28d double, "
            "revenue_at_risk double, inventory_exposure_score double, risk_level string",
            [
                (*TOYS_A, 4, 40, 8, 90, "High"),
                (*TOYS_B, 1, 10, 1, 38, "Low"),
                (*TEA_A, 5, 20, 3, 38, "Low"),
            ],
        ),
        grid=table(
            spark,
            f"scenario string, {LANE_SCHEMA}, scenario_forecast_units_28d double, "
            "scenario_service_risk double, scenario_revenue_at_risk double",
            [
                *[(BASE, *TOYS_A, 4, 0.9, 8), (SPIKE, *TOYS_A, 6, 1, 12)],
                *[(BASE, *TOYS_B, 1, 0.4, 1), (SPIKE, *TOYS_B, 1.5, 0.4, 1.5)],
                *[(BASE, *TEA_A, 5, 0.3, 3), (SPIKE, *TEA_A, 7.5, 0.4, 4.5)],
            ],
        ),
        states=table(
            spark,
            f"customer_state string, {SCORECARD_SCHEMA}",
            [("A", 2, 44, 0.5, 70), ("B", 1, 1, 0, 9)],
        ),
        sellers=table(
            spark,
            f"seller_id string, seller_state string, seller_city string, {SCORECARD_SCHEMA}",
            [
                ("s1", "A", "Town", 10, 20, 0.25, 100),
                ("s2", "A", "Town", 30, 60, 0.5, 50),
                ("s3", "A", "town", 8, 66, 1, 7),
            ],
        ),
        scored=table(
            spark,
            f"order_id string, customer_state string, {CATEGORY} string, {PROBABILITY} double, "
            "delivery_risk_score double, risk_level string",
            [
                ("o1", "A", "toys", 0.08, 8, "Low"),
                ("o2", "A", "tea", 0.8, 80, "High"),
                ("o3", "B", "toys", 0.02, 2, "Low"),
            ],
        ),
        queue=table(spark, "risk_level string", [("High",), ("High",), ("Low",)]),
    )


def test_scenario_summary_averages_risk_and_sums_revenue_and_units(build):
    assert sorted_rows(scenarios.summarise_scenarios(build.grid)) == [
        (BASE, 0.5333, 12, 10),
        (SPIKE, 0.6, 18, 15),
    ]


def test_revenue_at_risk_pivot_has_one_column_per_scenario(build):
    pivot_df = scenarios.pivot_revenue_at_risk(build.grid)
    assert sorted_rows(pivot_df, "category", "base_case", "demand_spike") == [
        ("tea", 3, 4.5),
        ("toys", 9, 13.5),
    ]


def test_location_scores_weight_sellers_by_order_count(build):
    assert sorted_rows(scorecards.score_seller_locations(build.sellers)) == [
        ("A", "Town", 2, 40, 50, 0.4375, 150),
        ("A", "town", 1, 8, 66, 1, 7),
    ]


def test_slicer_filters_only_applicable_tables(build):
    actual = slicing.compute_measures_by_slice(
        build.exposure, build.scored, build.grid, build.queue
    )
    assert sorted_rows(actual) == [
        ("all", "all", 70, 10, 166 / 3, 2, 30, 30),
        ("category", "tea", 20, 5, 38, 2, 80, 7.5),
        ("category", "toys", 50, 5, 64, 2, 5, 22.5),
        ("risk_level", "High", 40, 4, 90, 2, 80, 20),
        ("risk_level", "Low", 30, 6, 38, 0, 5, 10),
        ("scenario", BASE, 70, 10, 166 / 3, 2, 30, 12),
        ("scenario", SPIKE, 70, 10, 166 / 3, 2, 30, 18),
        ("state", "A", 60, 9, 64, 2, 44, 27.5),
        ("state", "B", 10, 1, 38, 2, 2, 2.5),
    ]


def test_kpi_summary_includes_counts_totals_and_model_metrics(spark, build):
    metrics = [
        ("MAE", 0.5),
        ("MAPE", 0.25),
        ("ROC AUC", None),
        ("Average Precision", 0.1),
    ]
    metrics = table(spark, "metric string, value double", metrics)
    [kpis] = sorted_rows(
        summarise_kpis(build.exposure, build.scored, build.grid, metrics)
    )
    assert kpis[2:] == (3, 10, 70, 1, 3, 1, 0.3, 2, 0.5, 0.25, None, 0.1)
