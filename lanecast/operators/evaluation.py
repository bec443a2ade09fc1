"""Model evaluation: ranking metrics, classification thresholds and forecast errors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    rint,
    sequence,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from lanecast.columns import (
    DELIVERY_MODEL,
    DEMAND_MODEL,
    LATE,
    PROBABILITY,
    TRAIN,
    VALIDATION,
)
from lanecast.functions.numeric import clip_lower, clip, round_half_even
from lanecast.operators.ranking import with_running_totals
from lanecast.operators.reshaping import (
    literal_table,
    explode_variants,
    combine_summaries,
)
from lanecast.operators.splits import validation_rows

ALL_ORDERS = "all"

# Metrics shown on the dashboard.
HEADLINE_METRICS = (
    "MAE",
    "MAPE",
    "Series Modeled",
    "ROC AUC",
    "Average Precision",
    "F1",
    "F1 Threshold",
    "Late Delivery Rate",
)
DEMAND_METRICS = ("MAE", "MAPE", "Training Rows", "Validation Rows", "Series Modeled")


@dataclass(frozen=True)
class Thresholds:
    """Evenly spaced probability thresholds for classifying an order as late."""

    lowest: float = 0.05
    spacing: float = 0.01
    count: int = 51

    def at(self, step: Column) -> Column:
        return self.lowest + self.spacing * step

    def highest_reached(self, probability: Column) -> Column:
        """Return the index of the highest threshold at or below `probability`, or -1 if none."""
        # Division only finds the nearest step, so compare against its threshold to be exact.
        nearest = clip(
            rint((probability - self.lowest) / self.spacing), 0, self.count - 1
        )
        return (nearest - (probability < self.at(nearest)).cast("int")).cast("int")


def ranking_metrics(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Compute class counts and the exact `roc_auc` and `average_precision` per `group`.

    Tied scores are aggregated first so they share a rank. Both metrics are derived from
    cumulative class counts in descending score order, which avoids pairwise row comparisons.
    """
    counts = df.groupBy(group, score).agg(*class_counts(label))
    total_cols = {"hits": "positives", "false_alarms": "negatives"}
    return compute_auc_metrics(
        with_running_totals(counts, group, [f"-{score}"], total_cols), group
    )


def class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    ]


def compute_auc_metrics(curve: DataFrame, group: str) -> DataFrame:
    """Compute ROC AUC and average precision from per-score class counts.

    `curve` must include cumulative true positives (`hits`) and false positives (`false_alarms`).
    """
    positives = col("positives")
    negatives = col("negatives")
    cumulative_tp = col("hits")
    concordant_pairs = F.sum(negatives * (cumulative_tp - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    precision = cumulative_tp / (cumulative_tp + col("false_alarms"))
    return curve.groupBy(group).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def ranking_by_segment(scored: DataFrame, prefix: str, segment_col: str) -> DataFrame:
    """Compute `ranking_metrics` for 'all' orders and each '<prefix>:<value>' of `segment_col`."""
    segments = array(lit(ALL_ORDERS), concat(lit(f"{prefix}:"), segment_col))
    segmented = scored.select(explode(segments).alias("segment"), PROBABILITY, LATE)
    if scored.isEmpty():
        count_fields = "segment string, positives long, negatives long"
        default_row = {"segment": ALL_ORDERS, "positives": 0, "negatives": 0}
        metric_fields = "roc_auc double, average_precision double"
        return literal_table(
            scored.sparkSession, [default_row], f"{count_fields}, {metric_fields}"
        )
    return ranking_metrics(segmented, "segment", PROBABILITY, LATE)


def sweep_thresholds(
    scored: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the confusion matrix, F1 and accuracy at each threshold.

    `is_best` flags the lowest threshold with the maximum F1. Orders are binned once by the highest
    threshold they meet, and all metrics are derived from that histogram, which has at most
    `thresholds.count + 1` bins.
    """
    bin_index = thresholds.highest_reached(col(PROBABILITY)).alias("reached")
    bins = scored.groupBy(bin_index).agg(*class_counts(LATE))
    histogram = bins.agg(collect_list(struct(*bins.columns)).alias("bins"))

    def build_confusion_matrix(step: Column) -> Column:
        def sum_bins(field: str, predicted_late: bool) -> Column:
            matching_bins = F.filter(
                "bins", lambda x: (x["reached"] >= step) == predicted_late
            )
            return aggregate(
                matching_bins[field], lit(0).cast("long"), lambda acc, x: acc + x
            )

        return struct(
            step.alias("step"),
            thresholds.at(step).alias("threshold"),
            sum_bins("positives", True).alias("true_positives"),
            sum_bins("negatives", True).alias("false_positives"),
            sum_bins("positives", False).alias("false_negatives"),
            sum_bins("negatives", False).alias("true_negatives"),
        )

    def with_metrics(counts: Column) -> Column:
        tp = counts["true_positives"]
        correct = tp + counts["true_negatives"]
        errors = counts["false_positives"] + counts["false_negatives"]
        f1 = zeroifnull(try_divide(2 * tp, 2 * tp + errors))
        return counts.withField("f1", f1).withField(
            "accuracy", try_divide(correct, correct + errors)
        )

    steps = sequence(lit(0), lit(thresholds.count - 1))
    threshold_metrics = transform(
        transform(steps, build_confusion_matrix), with_metrics
    )
    sweep = histogram.select(threshold_metrics.alias("sweep"))
    best_step = array_position("sweep.f1", array_max("sweep.f1")) - 1
    exploded = sweep.select(best_step.alias("_best"), inline("sweep"))
    return exploded.withColumn("is_best", col("step") == col("_best")).drop("_best")


def report_classifier(scored: DataFrame) -> DataFrame:
    """Return eight classifier metric rows from the scored training and validation orders.

    F1 and accuracy are optimistic because the threshold is tuned on the same validation set they
    are reported on.
    """
    holdout = validation_rows(scored).withColumn("segment", lit(ALL_ORDERS))
    row_counts = (
        count_if(col("split") == split).alias(split) for split in (TRAIN, VALIDATION)
    )
    summary = combine_summaries(
        ranking_metrics(holdout, "segment", PROBABILITY, LATE),
        sweep_thresholds(holdout).filter("is_best"),
        scored.agg(*row_counts, avg(LATE).alias("late_rate")),
    )
    metrics = {
        "ROC AUC": round_half_even(col("roc_auc"), 4),
        "Average Precision": round_half_even(col("average_precision"), 4),
        "F1": round_half_even(col("f1"), 4),
        "F1 Threshold": round_half_even(col("threshold"), 3),
        "Accuracy": round_half_even(col("accuracy"), 4),
        "Training Rows": col(TRAIN),
        "Validation Rows": col(VALIDATION),
        "Late Delivery Rate": round_half_even(col("late_rate"), 4),
    }
    return unpivot_metrics(summary, DELIVERY_MODEL, metrics)


def absolute_error(actual: Column, predicted: Column) -> Column:
    return F.abs(actual - predicted)


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute percentage error as a fraction.

    `actual` is floored at 1 to avoid dividing by zero on days without sales.
    """
    clipped_actual = clip_lower(actual, 1)
    return F.abs(clipped_actual - predicted) / clipped_actual


def with_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Add `predicted_units` (`prediction` floored at 0) and its absolute and percentage errors."""
    actual = col("units_sold")
    predicted = clip_lower(col("prediction"), 0)
    return predictions.withColumns(
        {
            "predicted_units": predicted,
            "absolute_error": absolute_error(actual, predicted),
            "percentage_error": percentage_error(actual, predicted),
        }
    )


def report_forecast(holdout_errors: DataFrame, training_days: int) -> DataFrame:
    """Return five demand metric rows. Errors are one day ahead, not over the 28-day horizon.

    All series share one calendar, so the training row count is derived without materializing rows.
    """
    summary = holdout_errors.agg(
        avg("absolute_error").alias("mae"),
        avg("percentage_error").alias("mape"),
        F.count("*").alias("held_out"),
        count_distinct("series_id").alias("series"),
    )
    values = (
        round_half_even(col("mae"), 3),
        round_half_even(col("mape"), 4),
        col("series") * training_days,
        col("held_out"),
        col("series"),
    )
    return unpivot_metrics(summary, DEMAND_MODEL, dict(zip(DEMAND_METRICS, values)))


def combine_metrics(demand: DataFrame, delivery: DataFrame) -> DataFrame:
    """Union both metric reports, numbering demand rows first, and flag the `headline` metrics."""
    offset_delivery = delivery.withColumn(
        "position", col("position") + len(DEMAND_METRICS)
    )
    return demand.unionByName(offset_delivery).withColumn("headline", is_headline())


def is_headline() -> Column:
    return col("metric").isin(*HEADLINE_METRICS)


def unpivot_metrics(
    summary: DataFrame, model: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the single-row `summary` into one numbered row per metric."""
    rows = (
        {
            "model": lit(model),
            "metric": lit(metric),
            "value": value.cast("double"),
            "position": lit(position).cast("long"),
        }
        for position, (metric, value) in enumerate(metrics.items(), start=1)
    )
    return explode_variants(summary, *rows)
