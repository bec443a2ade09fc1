"""Dashboard panels and BI report views, computed from the raw tables with the baseline models.

`lanecast.publishing.views` provides the same panels for any published build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.columns import CATEGORY
from lanecast.functions.bands import HIGH, MEDIUM
from lanecast.operators import actions, dashboard, scenarios, scorecards, slicing
from lanecast.operators.actions import QueueFilter
from lanecast.operators.orders import MONEY_COLUMNS
from lanecast.operators.slicing import SlicerSelection
from lanecast.plans.analysis import (
    baseline_decisions,
    baseline_delivery,
    baseline_demand,
)

# Default searches for `search_actions`: one of each type the search box supports.
EXAMPLE_SEARCHES = (
    QueueFilter(),
    QueueFilter("  +10% "),
    QueueFilter("COMBINED", actions.SCENARIO_LANE),
    QueueFilter("high review", actions.DELIVERY_LANE),
    QueueFilter("/ tq", actions.DEMAND_LANE),
    QueueFilter(".*"),
)
# Default slicer selection for `filtered_measures`.
STRESS_CASE = SlicerSelection(
    risk_level=(MEDIUM, HIGH), scenario=("Combined Disruption",)
)


def category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily forecast curves for the top six categories by forecast units.

    The curves are summed across all states and plotted in the dashboard's demand chart.
    """
    return dashboard.category_curves(baseline_demand(spark, folder).forecast)


def scenario_category_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast curves for the top categories, scaled to each scenario's volume.

    This lets the demand chart switch scenarios without recomputing the forecast.
    """
    decisions = baseline_decisions(spark, folder)
    return dashboard.scenario_curves(decisions.forecast, decisions.grid)


def scenario_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot revenue at risk to one row per category and one column per scenario.

    Shows category managers which disruption would have the largest impact on their category.
    """
    return scenarios.pivot_revenue_at_risk(baseline_decisions(spark, folder).grid)


def scenario_state_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk map data: delivery risk, display tone and bar length per state and scenario.

    Delivery risk is assumed to scale proportionally with volume.
    """
    decisions = baseline_decisions(spark, folder)
    return dashboard.risk_map(decisions.states, decisions.grid)


def leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 lanes by exposure, and the top 20 states and top 8 sellers by risk.

    The leaderboards share a schema so that a single dashboard panel can render them all.
    """
    decisions = baseline_decisions(spark, folder, *scorecards.SELLER_KEY)
    return dashboard.top_lists(
        decisions.exposure, decisions.states, decisions.delivery.sellers()
    )


def search_actions(
    spark: SparkSession, folder: str, searches: Sequence[QueueFilter] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Return the action queue rows that match each search.

    Search text is matched literally, since scenario names contain characters such as '+' and '%'.
    """
    queue = baseline_decisions(spark, folder, "seller_state").queue()
    return actions.run_searches(queue, searches)


def seller_geo_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate seller risk by seller state and city, weighted by order count.

    Risk shared by all sellers in a location suggests a logistics problem rather than a seller problem.
    """
    analysis = baseline_delivery(spark, folder, *scorecards.SELLER_KEY, *MONEY_COLUMNS)
    return scorecards.score_seller_locations(analysis.sellers())


def sliced_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six BI measures overall and by category, state, risk level and scenario.

    Reports can serve any single-value filter from this small aggregate without loading the orders.
    """
    decisions = baseline_decisions(spark, folder, "seller_state", CATEGORY)
    return slicing.compute_measures_by_slice(
        decisions.exposure, decisions.delivery.scored, decisions.grid, decisions.queue()
    )


def filtered_measures(
    spark: SparkSession, folder: str, choice: SlicerSelection = STRESS_CASE
) -> DataFrame:
    """Compute the six BI measures for a combination of multi-select slicers.

    Defaults to medium- and high-risk lanes under the combined disruption scenario.
    """
    decisions = baseline_decisions(spark, folder, "seller_state", CATEGORY)
    return slicing.compute_measures(
        decisions.exposure,
        decisions.delivery.scored,
        decisions.grid,
        decisions.queue(),
        choice,
    )


def lane_drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily forecasts and scenario outcomes for each high-exposure lane.

    Planners review these before reserving capacity for a lane.
    """
    decisions = baseline_decisions(spark, folder)
    high_exposure_lanes = decisions.exposure.filter(col("risk_level") == HIGH)
    return dashboard.drill_into_lanes(
        high_exposure_lanes, decisions.forecast, decisions.grid
    )


def state_order_drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders underlying each state's scorecard, ranked by descending late-delivery risk.

    Shows whether a state's score is driven by a few orders or spread across all of them.
    """
    analysis = baseline_delivery(spark, folder, *MONEY_COLUMNS)
    return dashboard.drill_into_states(analysis.states, analysis.scored)
