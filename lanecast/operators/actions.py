"""The action queue: the highest-priority lanes, orders and scenario cases in one ranked list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, lower

from lanecast.functions.bands import risk_level
from lanecast.functions.numeric import round_half_even
from lanecast.operators.exposure import EXPOSURE_ORDER
from lanecast.operators.ranking import top_n
from lanecast.operators.reshaping import explode_variants, union_by_name
from lanecast.operators.scorecards import PREDICTION_ORDER

# Values of the queue's `lane` column, which identifies the source of each row.
DEMAND_LANE = "Demand Forecast"
DELIVERY_LANE = "Delivery Risk"
SCENARIO_LANE = "Scenario"
QUEUE_LANES = (DEMAND_LANE, DELIVERY_LANE, SCENARIO_LANE)
ALL_LANES = "All"

_QUEUE_COLUMNS = ("lane", "title", "score", "risk_level", "impact", "action")
_ORDER_INPUTS = (
    "order_id",
    "seller_state",
    "customer_state",
    "delivery_risk_score",
    "risk_level",
    "total_price",
)
_WORST_CASE_ORDER = (
    "-scenario_service_risk",
    "-scenario_revenue_at_risk",
    "scenario",
    "series_id",
)


@dataclass(frozen=True)
class QueueLimits:
    """Maximum number of queue rows from each source."""

    lanes: int = 14
    orders: int = 14
    cases: int = 10

    @property
    def total(self) -> int:
        return self.lanes + self.orders + self.cases


@dataclass(frozen=True)
class QueueFilter:
    """A case-insensitive substring filter on the queue, optionally restricted to one lane."""

    text: str = ""
    lane: str = ALL_LANES

    def matches(self) -> Column:
        row_text = lower(concat_ws(" ", "lane", "title", "risk_level", "action"))
        text_matches = row_text.contains(lower(lit(self.text.strip())))
        return (
            text_matches
            if self.lane == ALL_LANES
            else text_matches & (col("lane") == self.lane)
        )


def build_action_queue(
    exposure: DataFrame,
    predictions: DataFrame,
    scenario_grid: DataFrame,
    limits: QueueLimits = QueueLimits(),
) -> DataFrame:
    """Union the top rows of the three sources and rank them by score, then by monetary impact."""
    lanes = top_n(exposure, EXPOSURE_ORDER, limits.lanes).select(
        lit(DEMAND_LANE),
        concat_ws(" / ", "category", "state_id"),
        "inventory_exposure_score",
        "risk_level",
        "revenue_at_risk",
        "recommended_action",
    )
    orders = top_n(
        predictions.select(*_ORDER_INPUTS), PREDICTION_ORDER, limits.orders
    ).select(
        lit(DELIVERY_LANE),
        concat_ws(" To ", "seller_state", "customer_state"),
        "delivery_risk_score",
        "risk_level",
        round_half_even(col("total_price"), 2),
        lit("review_promise_window"),
    )
    case_score = round_half_even(100 * col("scenario_service_risk"), 2)
    cases = top_n(scenario_grid, _WORST_CASE_ORDER, limits.cases).select(
        lit(SCENARIO_LANE),
        concat_ws(" / ", "scenario", "category", "state_id"),
        case_score,
        risk_level(case_score),
        "scenario_revenue_at_risk",
        "recommended_action",
    )
    candidates = union_by_name(
        source.toDF(*_QUEUE_COLUMNS) for source in (lanes, orders, cases)
    )
    queue = top_n(candidates, ["-score", "-impact", "lane", "title"], limits.total)
    return queue.withColumn("score", round_half_even(col("score"), 1))


def run_searches(queue: DataFrame, searches: Sequence[QueueFilter]) -> DataFrame:
    """Return one row per search and matching queue row, with a 1-based `search_id`."""
    match_columns = (
        {"search_id": lit(search_id), "_matches": search.matches()}
        for search_id, search in enumerate(searches, start=1)
    )
    exploded = explode_variants(queue, *match_columns, keep=queue.columns)
    return exploded.filter("_matches").select("search_id", *queue.columns)
