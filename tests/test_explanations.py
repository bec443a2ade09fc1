"""Tests for order risk explanations, checked against a reference tree traversal."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from lanecast.columns import PROBABILITY
from lanecast.models.delivery import DELIVERY_BOOSTING, LateDeliveryClassifier
from lanecast.models.explanations import explain_orders, compute_leaf_contributions
from lanecast.models.nodes import Node, extract_nodes
from lanecast.operators.delivery_features import DELIVERY_FEATURES
from lanecast.plans.analysis import Training, fitted_delivery
from lanecast.plans.fitted import order_risk_explanations
from tests.comparing import assert_same_rows, defined_result
from tests.made_up import MarketplaceBuilder
from tests.test_scale import get_executed_plan


def reference_contributions(
    trees: list[list[Node]], values: np.ndarray, train_mask: np.ndarray
):
    contributions = np.zeros(values.shape)
    for tree in trees:
        node_masks = {0: np.ones(len(values), bool)}
        for idx, node in enumerate(tree):
            if not node.is_leaf:
                left = (
                    values[:, node.feature].astype(np.float32).astype(float)
                    <= node.threshold
                )
                node_masks |= {
                    node.left: node_masks[idx] & left,
                    node.right: node_masks[idx] & ~left,
                }
        tree_output = sum(
            node_masks[idx] * node.value
            for idx, node in enumerate(tree)
            if node.is_leaf
        )
        means = {
            idx: tree_output[mask & train_mask].mean()
            for idx, mask in node_masks.items()
        }
        for idx, node in enumerate(tree):
            for child in () if node.is_leaf else (node.left, node.right):
                contributions[node_masks[child], node.feature] += (
                    means[child] - means[idx]
                )
    return contributions


def test_leaf_contributions_attribute_mean_change_to_split_feature():
    root = Node(0, 4, feature=1, left=1, right=2)
    child = Node(0, 2, feature=0, left=3, right=4)
    base_value, contributions = compute_leaf_contributions(
        [root, Node(2, rows=2), child, Node(4, rows=1), Node(8, rows=1)], 3
    )
    assert (base_value, contributions.tolist()) == (
        4,
        [[0, -2, 0], [-2, 2, 0], [2, 2, 0]],
    )


def test_contributions_match_reference_and_sum_to_log_odds(spark, sample, tmp_path):
    training = Training(delivery=replace(DELIVERY_BOOSTING, max_trees=8))
    explanations = order_risk_explanations(spark, sample, str(tmp_path), training)
    actual = explanations.toPandas()
    matrix = (
        defined_result(sample, "delivery_feature_matrix")
        .to_pandas()
        .sort_values("order_id")
    )
    features = list(DELIVERY_FEATURES)
    train_mask = (matrix.split == "train").to_numpy()
    wide = actual.pivot(index="order_id", columns="feature")
    contributions = wide.contribution[features]

    trees = extract_nodes(
        spark, LateDeliveryClassifier.load(spark, str(tmp_path)).trees
    )
    expected = reference_contributions(
        trees, matrix[features].to_numpy(float), train_mask
    )
    np.testing.assert_allclose(contributions, expected, atol=1e-9)
    np.testing.assert_allclose(wide.feature_value[features], matrix[features])
    log_odds = wide.base_log_odds.item_count + contributions.sum(axis=1)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), wide[PROBABILITY].item_count
    )
    np.testing.assert_allclose(contributions[train_mask].mean(), 0, atol=1e-9)

    ranked = actual.assign(fall=-actual.contribution).sort_values(
        ["order_id", "fall", "feature"]
    )
    assert list(ranked.position) == list(range(1, 20)) * len(matrix)
    assert list(wide.split.item_count) == list(matrix.split)
    assert contributions.abs().mean().idxmax() == "promised_lead_days"

    # A rerun reuses the saved model regardless of its own training settings.
    assert_same_rows(
        order_risk_explanations(spark, sample, str(tmp_path)), explanations
    )
    assert len(list(tmp_path.glob("explanations/*/_SUCCESS"))) == 2


def test_explain_orders_avoids_shuffle(spark, tmp_path):
    data_dir = (
        MarketplaceBuilder()
        .sale("punctual", 0)
        .sale("late", 56, delivered=70)
        .write(tmp_path)
    )
    training = Training(delivery=replace(DELIVERY_BOOSTING, max_trees=2))
    risk = fitted_delivery(spark, data_dir, training)
    explanations = explain_orders(risk.model, risk.orders)
    assert "Exchange hashpartitioning" not in get_executed_plan(explanations)
    assert len(explanations.collect()) == 2 * len(DELIVERY_FEATURES)
