"""Holdout evaluation of the baseline models, used as the benchmark for the fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanecast.columns import CATEGORY
from lanecast.operators import diagnostics, evaluation, forecast
from lanecast.operators.delivery_features import DELIVERY_FEATURES
from lanecast.operators.evaluation import Thresholds
from lanecast.plans.analysis import (
    BASELINE_COLUMNS,
    DeliveryRiskAnalysis,
    DemandAnalysis,
    Training,
    baseline_delivery,
    baseline_demand,
    fitted_delivery,
)
from lanecast.plans.delivery import delivery_feature_matrix
from lanecast.plans.staging import read_delivered, stage_orders_and_demand
from lanecast.workspace import run_in_parallel


def threshold_sweep(
    spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate 51 alert thresholds on the holdout orders and flag the one with the best F1.

    Late orders are rare, so a threshold of 0.5 would flag too few. The counts show the trade-off
    between true positives and false positives.
    """
    return evaluation.sweep_thresholds(
        baseline_delivery(spark, folder).holdout(), thresholds
    )


def roc_auc_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC on the holdout orders, overall and per customer state.

    A good overall AUC can hide poor discrimination within individual states.
    """
    holdout_df = baseline_delivery(spark, folder).holdout()
    segments_df = evaluation.ranking_by_segment(holdout_df, "state", "customer_state")
    return segments_df.select("segment", "positives", "negatives", "roc_auc")


def average_precision_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact average precision on the holdout orders, overall and per product category.

    Unlike ROC AUC, this metric emphasizes the top-ranked orders, which are the ones users act on.
    """
    holdout_df = baseline_delivery(spark, folder, CATEGORY).holdout()
    order_count = (col("positives") + col("negatives")).alias("orders")
    segments_df = evaluation.ranking_by_segment(holdout_df, "category", CATEGORY)
    return segments_df.select("segment", order_count, "positives", "average_precision")


def risk_calibration(
    spark: SparkSession, folder: str, training: Training | None = None
) -> DataFrame:
    """Compare predicted and observed late rates on the holdout orders, per 10-point score bin.

    Risk bands and exposure assume calibrated scores, which ranking metrics do not check. If
    `training` is given, the classifier is fitted and evaluated instead of the baseline.
    """
    if training is None:
        return diagnostics.compute_calibration(
            baseline_delivery(spark, folder).holdout()
        )
    return diagnostics.compute_calibration(
        fitted_delivery(spark, folder, training).holdout()
    )


def delivery_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each of the 19 order features between the training and later orders.

    Use this to find which inputs changed when holdout performance degrades.
    """
    return diagnostics.compute_feature_drift(
        delivery_feature_matrix(spark, folder), DELIVERY_FEATURES
    )


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight performance and dataset size metrics for the late-delivery baseline.

    The definitions match `fitted_classifier_report`, so the two reports are directly comparable.
    """
    return baseline_delivery(spark, folder).metrics().drop("position")


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand baseline's one-day-ahead error on the last 28 days and its dataset size.

    Demand is intermittent, so prefer MAE over MAPE.
    """
    return baseline_demand(spark, folder).metrics().drop("position")


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the demand and delivery reports into the metrics table published with the products.

    `headline` flags the metrics shown on the dashboard.
    """
    orders, daily_demand_df = stage_orders_and_demand(
        read_delivered(spark, folder), BASELINE_COLUMNS
    )
    reports = run_in_parallel(
        spark,
        lambda: DemandAnalysis.baseline(daily_demand_df).metrics(),
        lambda: DeliveryRiskAnalysis.baseline(orders).metrics(),
    )
    return evaluation.combine_metrics(*reports)


def delivery_permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the decrease in ROC AUC when each of the 19 order features is permuted.

    The baseline uses only the promised lead time and the state, so all other features score
    exactly 0.
    """
    return baseline_delivery(spark, folder).importance()


def demand_permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the increase in MAE when each of the 18 demand features is permuted.

    The baseline uses only two means and one lag, so all other features score exactly 0.
    """
    return baseline_demand(spark, folder).importance()


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the recursive forecast on the last 28 observed days, with errors per horizon day.

    `forecast_report` predicts each day from actuals. This measures the error when predictions are
    fed back as inputs.
    """
    demand = baseline_demand(spark, folder)
    return forecast.backtest(demand.panel, demand.model.forecast)
