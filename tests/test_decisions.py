"""Tests for exposure, scenarios and the action queue, using hand-computed expected values."""

from __future__ import annotations

import pytest

from lanecast.operators import actions, exposure, scenarios
from lanecast.operators.actions import QueueFilter
from tests.comparing import to_dict, sorted_rows
from tests.made_up import table


@pytest.fixture
def states(spark):
    schema = "customer_state string, avg_delivery_risk_score double, late_delivery_rate double"
    return table(spark, schema, [("AA", 10.0, 0.1), ("BB", 50.0, 0.2)])


def lanes(spark, states, *rows):
    """Build lane context from (name, state, forecast units, forecast revenue, recent mean, stddev)."""
    schema = "n string, s string, units double, money double, mean double, sd double"
    input_df = table(spark, schema, rows)
    totals_df = input_df.selectExpr(
        *("n series_id", "n category", "s store_id", "s state_id"),
        *(
            "units forecast_units_28d",
            "money forecast_revenue_28d",
            "0d forecast_freight_28d",
        ),
    )
    recent_stats_df = input_df.selectExpr(
        *("n series_id", "mean avg_recent_units", "sd demand_volatility"),
        *("1d avg_price", "0d recent_revenue_56d"),
    )
    return exposure.join_lane_context(totals_df, recent_stats_df, states)


@pytest.fixture
def scored(spark, states):
    lanes_df = lanes(
        spark, states, ("a", "AA", 112, 1000, 2, 2), ("b", "BB", 14, 500, 0.5, 0.5)
    )
    return exposure.score_exposure(exposure.with_revenue_at_risk(lanes_df))


def test_lane_in_unscored_state_falls_back_to_network_mean(spark, states):
    lane = lanes(spark, states, ("a", "ZZ", 1, 1, 1, 1)).first()
    assert (lane.customer_state, lane.avg_delivery_risk_score) == (None, 30)
    assert lane.late_delivery_rate == pytest.approx(0.15)


def test_exposure_matches_hand_computed_values(scored):
    metric_columns = (
        "demand_change_pct",
        "revenue_at_risk",
        "inventory_exposure_score",
    )
    assert sorted_rows(
        scored, "series_id", *metric_columns, "risk_level", "recommended_action"
    ) == [
        ("a", 1, 320.67, 100, "High", "reserve_capacity"),
        ("b", 0, 115, 49.2, "Medium", "delivery_guardrails"),
    ]


def test_first_matching_rule_determines_action(spark):
    signals = "inventory_exposure_score avg_delivery_risk_score demand_change_pct volatility_index"
    cases = [
        (70, 0, 0, 0, "reserve_capacity"),
        (69.9, 45, 0, 0, "delivery_guardrails"),
        (10, 0, 0.13, 2, "watch_acceleration"),
        (10, 0, 0.12 + 1e-12, 1.1, "monitor_volatility"),
        (10, 0, 0.12, 1 + 1e-12, "maintain_baseline"),
    ]
    schema = ", ".join(
        [*(f"{name} double" for name in signals.split()), "expected string"]
    )
    actions_df = table(spark, schema, cases).withColumn(
        "action", exposure.lane_action()
    )
    assert sorted_rows(actions_df, "expected", "action") == sorted(
        (case[-1],) * 2 for case in cases
    )


def test_scenarios_match_hand_computed_values(scored, states):
    grid_df = scenarios.apply_scenarios(scored, states).filter("series_id = 'b'")
    outcomes = {
        row[0]: row[1:]
        for row in sorted_rows(grid_df, grid_df.columns[-1], *grid_df.columns[-4:-1])
    }
    assert outcomes["Escalate Base Case"] == (14, 0.63, 115)
    assert outcomes["Escalate Demand Spike +15%"] == (16.1, 0.63, 132.25)
    assert outcomes["Escalate Combined Disruption"] == (16.1, 0.7152, 174.57)
    assert outcomes["Monitor Regional Rebalance"] == (13.72, 0.5585, 98.45)


@pytest.mark.parametrize("count", [0, 5_000])
def test_scenario_table_of_any_size_is_cross_joined_with_lanes(
    spark, scored, states, count
):
    rows = [(f"plan {n}", 1.0, 1.0, 1.0) for n in range(count)]
    scenarios_df = table(spark, scenarios.SCENARIO_FIELDS, rows)
    grid_df = scenarios.apply_scenario_table(scored, states, scenarios_df)
    assert (
        grid_df.select("scenario", "series_id").distinct().count()
        == grid_df.count()
        == 2 * count
    )


def test_multiplier_is_defined_for_zero_units(spark):
    schema = "scenario string, scenario_forecast_units_28d double, scenario_service_risk double"
    rows = [("Base Case", 0.0, 0.34), ("Growth", 3.0, 0.58), ("Halt", 0.0, 0.66)]
    summary_df = table(spark, schema, rows).selectExpr(
        "*", "0d scenario_revenue_at_risk"
    )
    outlook_df = scenarios.with_outlook(summary_df)
    assert sorted_rows(outlook_df, "scenario", "multiplier", "outlook", "tone") == [
        ("Base Case", 1, "within_limits", "Low"),
        ("Growth", 3, "watch", "Medium"),
        ("Halt", 1, "protect", "High"),
    ]


def test_search_text_is_trimmed_literal_and_case_insensitive(spark):
    queue_df = table(
        spark,
        "lane string, title string, risk_level string, action string, position long",
        [
            ("Scenario", "Demand Spike +15% / CAFÉ / AA", "High", "Escalate", 1),
            ("Delivery Risk", "AA To BB", "High", "review_promise_window", 2),
        ],
    )
    expected = {
        QueueFilter("  +15% "): [1],
        QueueFilter("café"): [1],
        QueueFilter("cafe"): [],
        QueueFilter("bb HIGH rev"): [2],
        QueueFilter("a_"): [],
        QueueFilter("aa"): [1, 2],
        QueueFilter("aa", "Delivery Risk"): [2],
    }
    actual = sorted_rows(
        actions.run_searches(queue_df, list(expected)), "search_id", "position"
    )
    assert actual == [
        (n, position)
        for n, hits in enumerate(expected.values(), start=1)
        for position in hits
    ]


def test_action_queue_applies_per_source_limits(spark, scored, states):
    base_schema = "order_id string, seller_state string, customer_state string"
    orders_df = table(
        spark,
        f"{base_schema}, delivery_risk_score double, risk_level string, total_price double",
        [(f"o{n}", "AA", "BB", 70.0, "High", 10.005) for n in range(5)],
    )
    grid_df = scenarios.apply_scenarios(scored, states)
    queue_df = actions.build_action_queue(
        scored, orders_df, grid_df, actions.QueueLimits(lanes=9, orders=2, cases=1)
    )
    assert list(to_dict(queue_df, "position", "title").values()) == [
        "Combined Disruption / a / AA",
        "a / AA",
        "AA To BB",
        "AA To BB",
        "b / BB",
    ]
