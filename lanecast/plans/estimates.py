"""Cheaper, approximate versions of the exact median, split, ranking metric and count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.columns import PURCHASED
from lanecast.operators import estimates
from lanecast.operators.lines import MEASUREMENT_COLUMNS, build_delivered_lines
from lanecast.operators.orders import roll_up_orders
from lanecast.operators.splits import with_estimated_split
from lanecast.plans.analysis import baseline_delivery
from lanecast.plans.staging import read_delivered, stage_orders
from lanecast.workspace import stage


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the imputation medians for line-level weight and volume, and order-level approval lag.

    A quantile sketch needs one pass, while exact medians need several. The counts show how many
    values are imputed.
    """
    lag_columns = ["approval_lag_hours"]
    lines = build_delivered_lines(read_delivered(spark, folder))
    staged = stage(
        lines.select("order_id", *MEASUREMENT_COLUMNS, *lag_columns), "lines"
    )
    order_medians = estimates.estimate_medians(
        roll_up_orders(staged, lag_columns), lag_columns
    )
    return estimates.estimate_medians(staged, MEASUREMENT_COLUMNS).unionByName(
        order_medians
    )


def approx_chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split orders at the approximate 78th percentile of purchase time.

    No ranking is required, and `cutoff` alone is enough to reproduce the split elsewhere.
    """
    return with_estimated_split(
        stage_orders(read_delivered(spark, folder), [PURCHASED]).rows
    )


def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the baseline's ROC AUC and average precision for each split.

    A histogram avoids the sort that the exact metrics require, which suits frequent monitoring.
    """
    return estimates.estimate_ranking_metrics(baseline_delivery(spark, folder).scored)


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of orders and late orders per seller.

    The scorecard attributes an order only to its first seller; this counts it for every seller involved.
    """
    return estimates.estimate_seller_orders(
        build_delivered_lines(read_delivered(spark, folder))
    )
