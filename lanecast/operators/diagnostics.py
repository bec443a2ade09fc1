"""Late-delivery risk diagnostics: calibration, feature drift and promised lead times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    stddev_samp,
    when,
)

from lanecast.columns import LATE, PROBABILITY, TRAIN, VALIDATION
from lanecast.functions.numeric import TOLERANCE
from lanecast.operators.reshaping import summary_rows

ROUTE = ("seller_state", "customer_state")
ROUTE_INPUTS = (*ROUTE, LATE, "promised_lead_days", "actual_delivery_days")
ON_TIME_PERCENT = 95

_SCORE_BAND_WIDTH = 10


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed late rates for each ten-point risk score band.

    A score of 100 falls in the band starting at 90. A positive `gap` means risk is overestimated.
    """
    band = least(
        floor(col("delivery_risk_score") / _SCORE_BAND_WIDTH) * _SCORE_BAND_WIDTH,
        lit(90),
    )
    return predictions.groupBy(band.cast("int").alias("score_from")).agg(
        count("*").alias("orders"),
        F.sum(LATE).alias("late_orders"),
        avg(PROBABILITY).alias("predicted_late_rate"),
        avg(LATE).alias("observed_late_rate"),
        (avg(PROBABILITY) - avg(LATE)).alias("gap"),
    )


def compute_feature_drift(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean shift from training to validation in a single pass.

    `shift` is measured in training standard deviations, and is null if training values are constant.
    """

    def build_stats(feature: str) -> dict[str, Column]:
        train_values, validation_values = (
            when(col("split") == split, col(feature)) for split in (TRAIN, VALIDATION)
        )
        return {
            "feature": lit(feature),
            "train_mean": avg(train_values),
            "train_deviation": stddev_samp(train_values),
            "validation_mean": avg(validation_values),
        }

    train_stddev = col("train_deviation")
    mean_diff = col("validation_mean") - col("train_mean")
    shift = when(train_stddev > TOLERANCE, mean_diff / train_stddev)
    return summary_rows(matrix, *map(build_stats, features)).withColumn("shift", shift)


def review_promises(
    orders: DataFrame, on_time_percent: int = ON_TIME_PERCENT
) -> DataFrame:
    """Compare each route's mean promised lead time with its actual delivery times.

    `days_needed` is the fewest whole days within which at least `on_time_percent` of orders arrived.
    Orders are pre-aggregated by delivery duration, so even the busiest route has one row per day.
    """
    by_duration = orders.groupBy(
        *ROUTE, ceil("actual_delivery_days").alias("days")
    ).agg(
        count("*").alias("orders"),
        F.sum(LATE).alias("late_orders"),
        F.sum("promised_lead_days").alias("promised_days"),
    )
    window = Window.partitionBy(*ROUTE)
    cum_orders = F.sum("orders").over(window.orderBy("days"))
    total_orders = F.sum("orders").over(window)
    coverage = by_duration.withColumn(
        "suffices", 100 * cum_orders >= on_time_percent * total_orders
    )
    routes = coverage.groupBy(*ROUTE).agg(
        F.sum("orders").alias("orders"),
        (F.sum("late_orders") / F.sum("orders")).alias("late_delivery_rate"),
        (F.sum("promised_days") / F.sum("orders")).alias("avg_promised_days"),
        F.min(when(col("suffices"), col("days"))).alias("days_needed"),
    )
    return routes.withColumn(
        "shortfall_days", col("days_needed") - col("avg_promised_days")
    )
