"""Queries for orders, order features and baseline late-delivery risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lanecast.columns import LATE, PURCHASED
from lanecast.operators import diagnostics, scorecards, splits
from lanecast.operators.delivery_features import (
    CODE_FEATURES,
    CODED_COLUMNS,
    PURCHASE_FEATURES,
    OrderFeatureEncoder,
)
from lanecast.operators.encoding import build_dictionary, with_codes
from lanecast.operators.json_records import json_records
from lanecast.operators.lines import (
    build_delivered_lines,
    impute_measurements,
    compute_measurement_medians,
)
from lanecast.operators.orders import (
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    roll_up_delivered_orders,
    roll_up_orders,
    rollup_inputs,
    with_order_features,
)
from lanecast.operators.quantiles import exact_quantile
from lanecast.operators.ranking import with_position
from lanecast.operators.scorecards import EXPORTED_ORDER_COLUMNS, PREDICTION_ORDER
from lanecast.plans.analysis import (
    CLASSIFIER_COLUMNS,
    DeliveryRiskAnalysis,
    baseline_delivery,
)
from lanecast.plans.staging import read_delivered, stage_orders
from lanecast.workspace import stage


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivered order: totals, means, main category, attributed seller and late label.

    Delivery dates are promised per order, so this is the grain of all delivery risk analysis.
    A multi-seller order is attributed entirely to the seller of its first item.
    """
    lines = build_delivered_lines(read_delivered(spark, folder))
    staged = stage(lines.select(sorted(rollup_inputs(ORDER_COLUMNS))), "lines")
    return roll_up_orders(
        impute_measurements(staged, compute_measurement_medians(staged))
    )


def order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's freight ratio, log amounts, calendar features, route flag and approval lag.

    All features are known before delivery. Missing approval lags are imputed with the order-level median.
    """
    lag_column = "approval_lag_hours"
    required_columns = (
        PURCHASED,
        "customer_state",
        "seller_state",
        *MONEY_COLUMNS,
        lag_column,
    )
    orders = stage_orders(read_delivered(spark, folder), required_columns).rows
    imputed_lag = coalesce(
        lag_column, lit(exact_quantile(orders, col(lag_column), 0.5))
    ).alias(lag_column)
    return with_order_features(orders).select(
        "order_id",
        "freight_ratio",
        "price_log",
        "freight_log",
        *PURCHASE_FEATURES,
        imputed_lag,
    )


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the label encoding dictionaries for customer state, seller state and category.

    Each code is the value's index in sorted order, so it is independent of row order and frequency.
    """
    orders = roll_up_delivered_orders(read_delivered(spark, folder), CODED_COLUMNS)
    return build_dictionary(orders, CODED_COLUMNS)


def encode_later_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the validation orders using dictionaries built from the training orders.

    Unseen values are encoded as -1, as they would be by a saved model. A large number of unseen
    values indicates that the dictionaries are stale.
    """
    staged = stage_orders(read_delivered(spark, folder), [PURCHASED, *CODED_COLUMNS])
    orders = splits.with_chronological_split(staged.rows)
    dictionary = build_dictionary(splits.training_rows(orders), CODED_COLUMNS)
    encoded = with_codes(splits.validation_rows(orders), dictionary, CODED_COLUMNS)
    return encoded.select("order_id", *CODE_FEATURES)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rank orders by purchase time and assign the earliest 78% to the training split.

    A random split would leak data from the validation period into training.
    """
    orders = stage_orders(read_delivered(spark, folder), [PURCHASED]).rows
    return splits.with_numbered_split(orders)


def delivery_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's 19 non-null features, the late label and the split for each order.

    This is the exact classifier input, so it can be used to benchmark alternative models.
    """
    staged = stage_orders(read_delivered(spark, folder), CLASSIFIER_COLUMNS)
    orders = splits.with_chronological_split(staged.rows)
    return OrderFeatureEncoder.fit(orders).encode(orders, LATE, "split")


def baseline_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order's late risk by comparing its promised lead time to its state's typical delivery time.

    The baseline needs no trees and can be verified by hand. It is the benchmark for the classifier.
    """
    input_columns = ("customer_state", "promised_lead_days", "usual_days")
    scored = baseline_delivery(spark, folder).scored
    return scored.select(
        "order_id", *input_columns, LATE, "split", *scorecards.RISK_COLUMNS
    )


def ranked_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all scored orders, ranked by descending risk.

    The output is meant to be shared, so it excludes customer-identifying data.
    """
    return rank_predictions(baseline_delivery(spark, folder, *EXPORTED_ORDER_COLUMNS))


def rank_predictions(analysis: DeliveryRiskAnalysis) -> DataFrame:
    """Compute `ranked_predictions` from an analysis whose orders are already staged."""
    return with_position(analysis.predictions(), PREDICTION_ORDER)


def prediction_json_records(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Serialize the ranked predictions as JSON records, optionally keeping only the first `limit`.

    Web clients receive every field in every record, with null for missing or non-finite values.
    """
    analysis = baseline_delivery(spark, folder, *EXPORTED_ORDER_COLUMNS)
    return json_records(analysis.predictions(), "order_id", PREDICTION_ORDER, limit)


def seller_scorecard(
    spark: SparkSession, folder: str, min_orders: int = scorecards.MIN_SELLER_ORDERS
) -> DataFrame:
    """Return the late rate and revenue per seller, ranked by descending mean delivery risk.

    Shows which sellers to contact first. Sellers with fewer than `min_orders` orders are excluded
    because the sample is too small.
    """
    scored = baseline_delivery(
        spark, folder, *scorecards.SELLER_KEY, *MONEY_COLUMNS
    ).scored
    return with_position(
        scorecards.score_sellers(scored, min_orders), scorecards.SELLER_ORDER
    )


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late rate and revenue per customer state, ranked by descending mean risk.

    This table supplies the destination state's delivery risk for each lane's exposure score.
    """
    scored = baseline_delivery(spark, folder, *MONEY_COLUMNS).scored
    return with_position(scorecards.score_states(scored), scorecards.STATE_ORDER)


def state_late_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed late-delivery rate and revenue per customer state.

    No model is involved, so these values serve as ground truth for the risk scores.
    """
    orders = roll_up_delivered_orders(
        read_delivered(spark, folder), scorecards.STATE_AGGREGATE_INPUTS
    )
    return scorecards.compute_late_rates(scorecards.aggregate_by_state(orders))


def route_promise_review(
    spark: SparkSession, folder: str, on_time_percent: int = diagnostics.ON_TIME_PERCENT
) -> DataFrame:
    """Compute the achievable promised lead time for each route from seller state to customer state.

    Supports the promise window review that the action queue recommends for risky routes, by showing
    how many days the mean promised lead time falls short of meeting `on_time_percent`.
    """
    orders = roll_up_delivered_orders(
        read_delivered(spark, folder), diagnostics.ROUTE_INPUTS
    )
    return diagnostics.review_promises(orders, on_time_percent)
