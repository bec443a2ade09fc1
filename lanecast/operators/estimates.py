"""Sketch-based estimates with bounded error, for monitoring where exact results are too costly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from lanecast.columns import LATE, PROBABILITY, TRAIN, VALIDATION
from lanecast.operators.evaluation import compute_auc_metrics, class_counts
from lanecast.operators.quantiles import quantile_grid
from lanecast.operators.reshaping import summary_rows


def estimate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute each column's exact counts and median (rank error <= `1 / accuracy`) in one pass."""
    column_stats = (
        {
            "column_name": lit(column),
            "known": count(column),
            "missing": count_if(col(column).isNull()),
            "median_estimate": percentile_approx(column, 0.5, accuracy),
        }
        for column in columns
    )
    return summary_rows(df, *column_stats)


def estimate_ranking_metrics(
    predictions: DataFrame, num_bins: int = 2_000
) -> DataFrame:
    """Estimate ROC AUC and average precision per split, using a histogram to avoid a full sort.

    Bin edges are quantiles of the late orders' probabilities, and each edge gets its own bin. Only
    orders strictly between two edges are incorrectly treated as ties, and they include about
    `1 / num_bins` of the late orders. This bounds the error for any probability distribution.
    """

    def late_quantiles(split: str) -> Column:
        is_late = (col("split") == split) & (col(LATE) == 1)
        return quantile_grid(when(is_late, col(PROBABILITY)), num_bins)

    grids = predictions.agg(late_quantiles(TRAIN), late_quantiles(VALIDATION)).first()
    edges = {0.0}.union(*(grid or [] for grid in grids))
    boundaries = (
        edges
        | {math.nextafter(edge, math.inf) for edge in edges}
        | {-math.inf, math.inf}
    )
    bucketizer = Bucketizer(
        splits=sorted(boundaries), inputCol=PROBABILITY, outputCol="bin"
    )

    window = Window.partitionBy("split").orderBy(desc("bin"))
    histogram = (
        bucketizer.transform(predictions)
        .groupBy("split", "bin")
        .agg(*class_counts(LATE))
    )
    running_totals = {"hits": F.sum("positives"), "false_alarms": F.sum("negatives")}
    curve = histogram.withColumns(
        {name: total.over(window) for name, total in running_totals.items()}
    )
    return compute_auc_metrics(curve, "split").withColumnsRenamed(
        {name: f"{name}_estimate" for name in ("roc_auc", "average_precision")}
    )


def estimate_seller_orders(lines: DataFrame, log2_sketch_size: int = 13) -> DataFrame:
    """Estimate the number of distinct orders and late orders in which each seller has a line.

    A theta sketch keeps a seller's smallest order hashes. It is compact and exact for the many
    small sellers, has about 1% error for the largest, and is unaffected by row order or duplicates.
    """

    def estimate_distinct(order_id: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(order_id, log2_sketch_size))

    return lines.groupBy("seller_id").agg(
        count("*").alias("line_count"),
        estimate_distinct(col("order_id")).alias("orders_estimate"),
        estimate_distinct(when(col(LATE) == 1, col("order_id"))).alias(
            "late_orders_estimate"
        ),
    )
