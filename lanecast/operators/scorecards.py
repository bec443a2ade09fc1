"""Delivery risk scorecards by order, seller, seller location and customer state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from lanecast.columns import CATEGORY, LATE, PROBABILITY, PURCHASED
from lanecast.functions.bands import risk_level
from lanecast.functions.numeric import round_half_even

# Minimum sample size needed to score a seller reliably.
MIN_SELLER_ORDERS = 8

SELLER_KEY = ("seller_id", "seller_state", "seller_city")
RISK_COLUMNS = (PROBABILITY, "delivery_risk_score", "risk_level")
# Order attributes included in the published predictions. None of them identifies the customer.
EXPORTED_ORDER_COLUMNS = (
    "customer_state",
    "seller_state",
    "seller_city",
    CATEGORY,
    "total_price",
    "total_freight",
    "promised_lead_days",
    "actual_delivery_days",
    "delivery_slip_days",
    LATE,
)

STATE_AGGREGATE_INPUTS = ("customer_state", LATE, "total_price")

PREDICTION_ORDER = ("-delivery_risk_score", "order_id")
SELLER_ORDER = ("-avg_delivery_risk_score", *SELLER_KEY)
STATE_ORDER = ("-avg_delivery_risk_score", "customer_state")


def with_risk(scored_df: DataFrame) -> DataFrame:
    """Add the 0-100 risk score and the risk level derived from the late-delivery probability."""
    risk_df = scored_df.withColumn(
        "delivery_risk_score", round_half_even(100 * col(PROBABILITY), 1)
    )
    return risk_df.withColumn("risk_level", risk_level(col("delivery_risk_score")))


def order_predictions(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the order-level export columns, followed by `extra_columns`."""
    purchase_date = col(PURCHASED).cast("date").alias("order_purchase_date")
    return scored_df.select(
        "order_id",
        *EXPORTED_ORDER_COLUMNS,
        *RISK_COLUMNS,
        purchase_date,
        *extra_columns,
    )


def score_sellers(
    scored_df: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Compute risk, late rate, revenue and freight per seller.

    Sellers with a null city or fewer than `min_orders` orders are excluded.
    """
    return (
        scored_df.filter(col("seller_city").isNotNull())
        .groupBy(*SELLER_KEY)
        .agg(
            *_scorecard_measures(),
            round_half_even(F.sum("total_freight"), 2).alias("total_freight"),
        )
        .filter(col("orders") >= min_orders)
    )


def score_states(scored_df: DataFrame) -> DataFrame:
    """Compute risk, late rate, revenue and mean freight per customer state."""
    return scored_df.groupBy("customer_state").agg(
        *_scorecard_measures(),
        round_half_even(avg("total_freight"), 2).alias("avg_freight"),
    )


def score_seller_locations(sellers_df: DataFrame) -> DataFrame:
    """Aggregate the seller scorecard by state and city, weighting each seller by order count."""
    weighted_averages = (
        (F.sum(col(name) * col("orders")) / F.sum("orders")).alias(name)
        for name in ("avg_delivery_risk_score", "late_delivery_rate")
    )
    return sellers_df.groupBy("seller_state", "seller_city").agg(
        count("*").alias("seller_count"),
        F.sum("orders").alias("orders"),
        *weighted_averages,
        round_half_even(F.sum("total_revenue"), 2).alias("total_revenue"),
    )


def aggregate_by_state(orders_df: DataFrame) -> DataFrame:
    """Compute order count, late order count and revenue per customer state."""
    return orders_df.groupBy("customer_state").agg(
        count("*").alias("orders"),
        F.sum(LATE).alias("late_orders"),
        F.sum("total_price").alias("revenue"),
    )


def compute_late_rates(state_totals_df: DataFrame) -> DataFrame:
    """Format the state aggregates for reporting and add the observed late-delivery rate."""
    return state_totals_df.select(
        "customer_state",
        "orders",
        "late_orders",
        round_half_even(col("late_orders") / col("orders"), 4).alias(
            "late_delivery_rate"
        ),
        round_half_even(col("revenue"), 2).alias("total_revenue"),
    )


def _scorecard_measures() -> list[Column]:
    # Scored orders are unique, so a row count suffices and avoids a count-distinct shuffle.
    return [
        count("*").alias("orders"),
        round_half_even(avg("delivery_risk_score"), 2).alias("avg_delivery_risk_score"),
        round_half_even(avg(LATE), 4).alias("late_delivery_rate"),
        round_half_even(F.sum("total_price"), 2).alias("total_revenue"),
    ]
