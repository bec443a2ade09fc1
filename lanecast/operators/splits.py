"""Chronological train/validation splits, so models are evaluated only on orders after the training set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from lanecast.columns import PURCHASED, TRAIN, VALIDATION
from lanecast.functions.times import epoch_seconds, timestamp_literal
from lanecast.operators.quantiles import exact_quantile
from lanecast.operators.ranking import with_position

TRAIN_PERCENT = 78
PURCHASE_ORDER = (PURCHASED, "order_id")


def split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALIDATION)


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def validation_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == VALIDATION)


def with_chronological_split(
    orders: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `split`, assigning exactly the first `train_percent` of staged orders (rounded down) to training.

    Ordering follows `PURCHASE_ORDER`. Only the split boundary is computed, by scanning the purchase
    timestamps, which avoids sorting or shuffling the full orders table.
    """
    total_count = orders.count()
    train_count = total_count * train_percent // 100
    if not 0 < train_count < total_count:
        return orders.withColumn("split", split_label(lit(train_count > 0)))

    purchased = col(PURCHASED)
    # Use the quantile halfway between the last training order and the first validation order.
    fraction = (train_count - 0.5) / (total_count - 1)
    boundary = timestamp_literal(
        math.ceil(
            exact_quantile(orders, epoch_seconds(purchased), fraction, total_count)
        )
    )
    is_train = purchased < boundary
    if remaining_count := train_count - orders.filter(is_train).count():
        tied_orders = with_position(
            orders.filter(purchased == boundary).select("order_id"), ["order_id"]
        )
        last_train_id = (
            tied_orders.filter(col("position") == remaining_count).first().order_id
        )
        is_train |= (purchased == boundary) & (col("order_id") <= last_train_id)
    return orders.withColumn("split", split_label(is_train))


def with_numbered_split(
    orders: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add the exact chronological `split` and each order's `position`. This requires a sort."""
    ranked_orders = with_position(orders, PURCHASE_ORDER)
    train_count = ranked_orders.count() * train_percent // 100
    return ranked_orders.withColumn(
        "split", split_label(col("position") <= train_count)
    )


def with_estimated_split(
    orders: DataFrame, train_percent: int = TRAIN_PERCENT, accuracy: int = 10_000
) -> DataFrame:
    """Add `cutoff` and `split` from a single-pass quantile sketch (relative rank error <= `1 / accuracy`).

    Orders purchased at or before the cutoff go to training, so tied timestamps share a split.
    """
    approx_cutoff = percentile_approx(PURCHASED, train_percent / 100, accuracy)
    # Collect the cutoff once as a literal, since the estimate can vary with sketch merge order.
    cutoff = lit(orders.agg(approx_cutoff.cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return orders.withColumns(
        {"cutoff": cutoff, "split": split_label(col(PURCHASED) <= cutoff)}
    )
