"""Inventory exposure: forecast revenue at risk and a recommended action for each lane.

Marketplace data has no stock levels, so exposure is a modelled signal. It increases with forecast
growth, recent volatility, the delivery risk of the lane's state, and the lane's revenue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from lanecast.functions.bands import EXPOSURE_BANDS, risk_level
from lanecast.functions.numeric import (
    TOLERANCE,
    clip_upper,
    clip,
    exceeds_threshold,
    safe_ratio,
    meets_threshold,
    round_half_even,
)
from lanecast.operators.forecast import HORIZON_DAYS
from lanecast.operators.quantiles import exact_quantile
from lanecast.operators.series import RECENT_COLUMNS

# Baseline share of forecast revenue at risk, and the maximum share each pressure factor adds.
BASE_SHARE_AT_RISK = 0.07
SHARE_AT_RISK = {
    "volatility_pressure": 0.16,
    "growth_pressure": 0.22,
    "delivery_pressure": 0.24,
}
# Weights of the four exposure score factors. Each factor is normalized to [0, 1].
EXPOSURE_WEIGHTS = {
    "growth_pressure": 0.34,
    "volatility_pressure": 0.25,
    "delivery_pressure": 0.23,
    "revenue_share": 0.18,
}
# This quantile maps to a score of 100, so that outliers do not compress the other lanes' scores.
FULL_SCORE_QUANTILE = 0.96

PRESSURES = ("growth_pressure", "volatility_pressure", "delivery_pressure")
EXPOSURE_ORDER = ("-inventory_exposure_score", "-forecast_revenue_28d", "series_id")


def network_mean(states: DataFrame, metric: str) -> Column:
    """Return the unweighted mean of a scorecard metric across states as a scalar subquery."""
    return states.agg(avg(metric)).scalar()


def join_lane_context(
    totals: DataFrame, recent_demand: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each lane's forecast totals to its recent demand and state-level delivery risk.

    States missing from the scorecard fall back to the network mean.
    """
    risk_cols = ("avg_delivery_risk_score", "late_delivery_rate")
    state_risk = states.select("customer_state", *risk_cols)
    return (
        totals.join(
            recent_demand.select("series_id", *RECENT_COLUMNS), "series_id", "left"
        )
        .join(state_risk, col("state_id") == col("customer_state"), "left")
        .withColumns(
            {name: coalesce(name, network_mean(states, name)) for name in risk_cols}
        )
    )


def with_revenue_at_risk(lanes: DataFrame) -> DataFrame:
    """Add the demand signals, the three pressure factors in [0, 1], and `revenue_at_risk`."""
    avg_units = col("avg_recent_units")
    change = safe_ratio(col("forecast_units_28d"), HORIZON_DAYS * avg_units) - 1
    signals = {
        "demand_change_pct": when(F.abs(change) <= TOLERANCE, 0.0).otherwise(change),
        "volatility_index": clip(safe_ratio(col("demand_volatility"), avg_units), 0, 3),
    }
    pressure_factors = {
        "growth_pressure": clip(col("demand_change_pct"), 0, 1.5) / 1.5,
        "volatility_pressure": clip_upper(col("volatility_index"), 2) / 2,
        "delivery_pressure": clip(col("avg_delivery_risk_score") / 100, 0, 1),
    }
    at_risk = col("forecast_revenue_28d") * _weighted_sum(
        SHARE_AT_RISK, BASE_SHARE_AT_RISK
    )
    enriched = lanes.withColumns(signals).withColumns(pressure_factors)
    return enriched.withColumn("revenue_at_risk", round_half_even(at_risk, 2))


def score_exposure(
    lanes: DataFrame, weights: Mapping[str, float] = EXPOSURE_WEIGHTS
) -> DataFrame:
    """Replace the pressure columns of staged lanes with a 0-100 score, risk level and action."""
    max_revenue = lanes.agg(F.max("forecast_revenue_28d")).first()[0]
    revenue_share = safe_ratio(col("forecast_revenue_28d"), lit(max_revenue))
    factors = lanes.withColumn("revenue_share", revenue_share)
    weighted = factors.withColumn("_raw", _weighted_sum(weights))

    raw_score = col("_raw")
    score_cap = max(
        exact_quantile(weighted, raw_score, FULL_SCORE_QUANTILE) or 0.0, 0.01
    )
    scaled = weighted.withColumn("_scaled", clip(100 * raw_score / score_cap, 0, 100))
    scored = scaled.withColumn(
        "inventory_exposure_score", round_half_even(col("_scaled"), 1)
    )
    labels = {
        "risk_level": risk_level(col("inventory_exposure_score"), EXPOSURE_BANDS),
        "recommended_action": lane_action(),
    }
    return scored.withColumns(labels).drop(
        *PRESSURES, "revenue_share", "_raw", "_scaled"
    )


def lane_action() -> Column:
    """Return the recommended action for a scored lane, using the first matching rule."""
    return (
        when(meets_threshold(col("inventory_exposure_score"), 70), "reserve_capacity")
        .when(
            meets_threshold(col("avg_delivery_risk_score"), 45), "delivery_guardrails"
        )
        .when(exceeds_threshold(col("demand_change_pct"), 0.12), "watch_acceleration")
        .when(exceeds_threshold(col("volatility_index"), 1), "monitor_volatility")
        .otherwise("maintain_baseline")
    )


def _weighted_sum(weights: Mapping[str, float], base: float = 0.0) -> Column:
    return sum((weight * col(name) for name, weight in weights.items()), lit(base))
