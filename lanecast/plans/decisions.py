"""Exposure, scenario, action and KPI queries for all lanes, using the baseline models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators import exposure, scenarios
from lanecast.operators.kpis import BuildLabels
from lanecast.operators.ranking import with_position
from lanecast.plans.analysis import baseline_decisions
from lanecast.publishing.advice import summarize_actions
from lanecast.sources import filesystem
from lanecast.workspace import run_in_parallel, stage


def lane_context(spark: SparkSession, folder: str) -> DataFrame:
    """Join each lane's 28-day forecast totals with its recent demand and its state's delivery risk.

    This combines both models' outputs. States without a scorecard fall back to the mean of all states.
    """
    return baseline_decisions(spark, folder).lanes()


def lane_revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lane's growth, volatility and delivery pressure, and the resulting revenue at risk.

    Shows which of the three factors drives a lane's exposure.
    """
    signal_columns = ("demand_change_pct", "volatility_index", *exposure.PRESSURES)
    lanes = exposure.with_revenue_at_risk(lane_context(spark, folder))
    return lanes.select(
        "series_id", "forecast_revenue_28d", *signal_columns, "revenue_at_risk"
    )


def inventory_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lane's exposure score, band and recommended action, ranked by descending exposure.

    Shows planners where to reserve capacity. Scores are relative to the other lanes in the same
    run, so they are not comparable across runs.
    """
    return with_position(
        baseline_decisions(spark, folder).exposure, exposure.EXPOSURE_ORDER
    )


def scenario_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lane's units, service risk and revenue at risk under the six standard scenarios.

    Shows which lanes would need escalation if demand, freight or delivery times changed.
    """
    return baseline_decisions(spark, folder).grid


def planning_scenario_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every lane under each custom scenario in `planning_scenarios.parquet`.

    This lets planners test their own multipliers without code changes.
    """
    path = filesystem.join(folder, "planning_scenarios.parquet")
    planning_scenarios = spark.read.schema(scenarios.SCENARIO_FIELDS).parquet(path)
    decisions = baseline_decisions(spark, folder)
    grid = scenarios.apply_scenario_table(
        decisions.exposure, decisions.states, planning_scenarios
    )
    return grid.drop("item_id", "store_id")


def scenario_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each standard scenario across all lanes: mean service risk, revenue at risk and units.

    The six rows show the network-wide cost of each disruption.
    """
    return scenarios.summarise_scenarios(scenario_grid(spark, folder))


def scenario_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return each standard scenario's volume relative to the base case, planning outlook and display tone.

    The dashboard scales its forecast curves and risk map by this volume `multiplier`.
    """
    return scenarios.compute_outlooks(scenario_grid(spark, folder))


def action_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the most exposed lanes, riskiest orders and worst scenario cases into one ranked queue.

    The queue is a daily work list, so each source is capped at a row count a team can act on.
    """
    return baseline_decisions(spark, folder, "seller_state").queue()


def recommendation_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the description, case count and monetary value for each action code in use.

    This lookup table joins to the exposure table, scenario grid and action queue on `action`.
    All three cover the same lanes, so summing amounts across them would double count.
    """
    decisions = baseline_decisions(spark, folder, "seller_state")
    return summarize_actions(decisions.exposure, decisions.grid, decisions.queue())


def executive_kpis(
    spark: SparkSession, folder: str, labels: BuildLabels = BuildLabels()
) -> DataFrame:
    """Return a single row of forecast, exposure, delivery risk, scenario and model quality KPIs.

    The KPIs populate the dashboard header and are checked against the minimum release thresholds.
    """
    decisions = baseline_decisions(spark, folder)
    metrics, _ = run_in_parallel(
        spark, lambda: stage(decisions.metrics(), "metrics"), lambda: decisions.grid
    )
    return decisions.kpis(metrics, labels)
