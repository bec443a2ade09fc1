"""Decompose an order's predicted log-odds into feature contributions (Saabas method).

A node's value is the tree's mean output over the training orders that reached it. Each split on an
order's decision path attributes the change in that value to the split feature. Contributions depend
only on the leaf, so they are precomputed per leaf and summed over the leaves an order reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode_outer, sort_array, struct

from lanecast.columns import PROBABILITY
from lanecast.models.boosting import feature_values
from lanecast.models.delivery import LateDeliveryClassifier
from lanecast.models.nodes import Node, extract_nodes
from lanecast.operators.delivery_features import DELIVERY_FEATURES


def explain_orders(
    model: LateDeliveryClassifier, orders: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one contribution row per staged order and feature, passing through `keep_cols`.

    An order's `contribution` values and `base_log_odds` sum to its predicted log-odds.
    `position` ranks its features by descending contribution, with ties broken by feature name.
    """
    spark = orders.sparkSession
    num_features = len(DELIVERY_FEATURES)
    root_values, leaf_contribs = zip(
        *(
            compute_leaf_contributions(tree, num_features)
            for tree in extract_nodes(spark, model.trees)
        )
    )
    contributions = model.forest.totals(
        feature_values(DELIVERY_FEATURES), leaf_contribs
    )
    features_df = model.encoder.encode(orders, *keep_cols)
    explained_df = model.predict(features_df).withColumn("credits", contributions)

    entries = (
        struct(
            (-col("credits")[idx]).alias("rank"),
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            col("credits")[idx].alias("contribution"),
        )
        for idx, name in enumerate(DELIVERY_FEATURES)
    )
    ranked_entries = posexplode_outer(sort_array(array(*entries))).alias("at", "entry")
    return explained_df.select(
        "order_id", *keep_cols, "prediction", ranked_entries
    ).select(
        *(
            "order_id",
            "entry.feature",
            "entry.feature_value",
            *keep_cols,
            "entry.contribution",
        ),
        (col("at") + 1).alias("position"),
        lit(sum(root_values)).alias("base_log_odds"),
        col("prediction").alias(PROBABILITY),
    )


def compute_leaf_contributions(
    tree: Sequence[Node], num_features: int
) -> tuple[float, np.ndarray]:
    """Return the tree's root value and a (leaf, feature) matrix of contributions."""
    values = [node.value for node in tree]
    split_nodes = [(idx, node) for idx, node in enumerate(tree) if not node.is_leaf]
    for idx, node in reversed(split_nodes):
        children = (node.left, node.right)
        values[idx] = (
            sum(values[child] * tree[child].rows for child in children) / node.rows
        )

    contributions = np.zeros((len(tree), num_features))
    for idx, node in split_nodes:
        for child in (node.left, node.right):
            contributions[child] = contributions[idx]
            contributions[child, node.feature] += values[child] - values[idx]
    return values[0], contributions[[node.is_leaf for node in tree]]
