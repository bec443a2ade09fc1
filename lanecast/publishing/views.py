"""Dashboard views over a published build. Querying them does not retrain any model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from lanecast.operators import dashboard, evaluation, scenarios, scorecards, slicing
from lanecast.operators.actions import QueueFilter
from lanecast.operators.importance import with_relative_importance
from lanecast.operators.ranking import top_n
from lanecast.operators.slicing import SlicerSelection
from lanecast.publishing.advice import summarize_actions
from lanecast.publishing.products import PRODUCT_NAMES, Products

TOP_FEATURE_COUNT = 10

_PANELS: dict[str, Callable[[Products], DataFrame]] = {
    "measures": lambda products: slicing.compute_measures(
        products.inventory_exposure_recommendations,
        products.delivery_risk_predictions,
        products.what_if_scenarios,
        products.decision_action_queue,
    ),
    "leaderboards": lambda products: dashboard.top_lists(
        products.inventory_exposure_recommendations,
        products.state_delivery_summary,
        products.seller_risk_summary,
    ),
    "category_forecast": lambda products: dashboard.category_curves(
        products.demand_forecast
    ),
    "scenario_summary": lambda products: scenarios.summarise_scenarios(
        products.what_if_scenarios
    ),
    "scenario_category_matrix": lambda products: scenarios.pivot_revenue_at_risk(
        products.what_if_scenarios
    ),
    "seller_geo_risk": lambda products: scorecards.score_seller_locations(
        products.seller_risk_summary
    ),
    "lane_drill_through": lambda products: dashboard.drill_into_lanes(
        products.inventory_exposure_recommendations,
        products.demand_forecast,
        products.what_if_scenarios,
    ),
    "state_order_drill_through": lambda products: dashboard.drill_into_states(
        products.state_delivery_summary, products.delivery_risk_predictions
    ),
    "recommendation_guide": lambda products: summarize_actions(
        products.inventory_exposure_recommendations,
        products.what_if_scenarios,
        products.decision_action_queue,
    ),
    "headline_metrics": lambda products: products.model_metrics.filter(
        evaluation.is_headline()
    ),
    "leading_features": lambda products: top_n(
        with_relative_importance(products.feature_importance),
        ["-importance", "feature"],
        TOP_FEATURE_COUNT,
    ),
}

# These views compare each scenario with the base case, so the scenario filter is applied last.
_COMPARISONS: dict[str, Callable[[Products], DataFrame]] = {
    "scenario_outlook": lambda products: scenarios.compute_outlooks(
        products.what_if_scenarios
    ),
    "scenario_category_forecast": lambda products: dashboard.scenario_curves(
        products.demand_forecast, products.what_if_scenarios
    ),
    "scenario_state_risk": lambda products: dashboard.risk_map(
        products.state_delivery_summary, products.what_if_scenarios
    ),
}

VIEW_NAMES = (*PRODUCT_NAMES, *_PANELS, *_COMPARISONS)


def view(
    products: Products,
    name: str,
    selection: SlicerSelection = SlicerSelection(),
    queue_filter: QueueFilter = QueueFilter(),
) -> DataFrame:
    """Return a view from `VIEW_NAMES` with the slicer selection and action queue filter applied."""
    if name not in VIEW_NAMES:
        raise ValueError(
            f"There is no view {name!r}; choose from {', '.join(VIEW_NAMES)}"
        )
    if name in _COMPARISONS:
        comparison_df = _COMPARISONS[name](
            _filter_products(products, replace(selection, scenario=()), queue_filter)
        )
        return selection.keep(comparison_df, slicing.SCENARIO_SLICERS)
    filtered = _filter_products(products, selection, queue_filter)
    return _PANELS[name](filtered) if name in _PANELS else getattr(filtered, name)


def _filter_products(
    products: Products, selection: SlicerSelection, queue_filter: QueueFilter
) -> Products:
    exposure_df = products.inventory_exposure_recommendations
    scenarios_df = selection.keep(products.what_if_scenarios, slicing.SCENARIO_SLICERS)
    actions_df = products.decision_action_queue.filter(queue_filter.matches())
    return replace(
        products,
        inventory_exposure_recommendations=selection.keep(
            exposure_df, slicing.LANE_SLICERS
        ),
        demand_forecast=selection.keep_with_lanes(
            products.demand_forecast, exposure_df
        ),
        what_if_scenarios=selection.keep_with_lanes(scenarios_df, exposure_df),
        delivery_risk_predictions=selection.keep(
            products.delivery_risk_predictions, slicing.ORDER_SLICERS
        ),
        state_delivery_summary=selection.keep(
            products.state_delivery_summary, slicing.STATE_SLICERS
        ),
        decision_action_queue=selection.keep(actions_df, slicing.ACTION_SLICERS),
    )
