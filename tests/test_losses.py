"""Tests for per-round boosting losses, checked against MLlib and hand-computed values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from lanecast.models.boosting import BoostingParams, feature_vector, fit_trees
from lanecast.models.losses import LogLoss, SquaredError, loss_curve
from lanecast.operators.importance import ModelTask, roc_auc_by_variant
from lanecast.plans.fitted import full_training_job
from tests.comparing import sorted_rows
from tests.made_up import MarketplaceBuilder, table
from tests.test_models import FEW_TREES
from tests.test_scale import get_executed_plan

TASK = ModelTask("toy", ["id"], ["x", "y"], "label", roc_auc_by_variant)


@pytest.mark.parametrize(
    ("estimator", "loss", "by_mllib"),
    [
        # MLlib reports the deviance, which is twice the log loss.
        (GBTClassifier, LogLoss(), lambda evaluate, df: np.divide(evaluate(df), 2)),
        (GBTRegressor, SquaredError(), lambda evaluate, df: evaluate(df, "squared")),
    ],
)
def test_loss_curve_matches_mllib(spark, estimator, loss, by_mllib):
    rand = random.Random(4).random
    points = [
        (n, rand(), rand(), "train" if n % 4 else "validation") for n in range(400)
    ]
    labelled = [(*point, float(rand() < point[1] * point[2])) for point in points]
    df = table(
        spark, "id long, x double, y double, split string, label double", labelled
    )
    model = fit_trees(
        estimator(), df.where("split = 'train'"), TASK, BoostingParams(0.3, 9, 5, 3)
    )

    curve = loss_curve(model, df, TASK, loss).orderBy("round").toPandas()
    assert list(curve["round"]) == list(range(1, 10))
    assert {*zip(curve.training_rows, curve.validation_rows)} == {(300, 100)}
    for split in ("train", "validation"):
        split_df = df.where(col("split") == split).select(
            "label", feature_vector(TASK.features)
        )
        expected = by_mllib(model.evaluateEachIteration, split_df)
        np.testing.assert_allclose(curve[f"{split}_loss"], expected, rtol=1e-12)

    train_only_curve = loss_curve(model, df.where("split = 'train'"), TASK, loss)
    validation_metrics = sorted_rows(
        train_only_curve, "validation_rows", "validation_loss", "constant_loss"
    )
    assert validation_metrics == [(0, None, None)] * 9


def test_confidently_wrong_constant_baseline_has_finite_loss(spark, tmp_path):
    data_dir = (
        MarketplaceBuilder()
        .sale("punctual", 0)
        .sale("late", 56, delivered=70)
        .write(tmp_path)
    )
    curves = full_training_job(spark, data_dir, FEW_TREES)
    actual = sorted_rows(
        curves, "model", "round", "training_rows", "validation_rows", "constant_loss"
    )
    assert actual == [
        *(("Demand Forecast", n, 1, 28, pytest.approx(1 / 28)) for n in (1, 2, 3)),
        *(
            ("Late Delivery Risk", n, 1, 1, pytest.approx(-math.log(1e-15)))
            for n in (1, 2, 3)
        ),
    ]


def test_empty_training_set_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows to train"):
        full_training_job(
            spark, MarketplaceBuilder().sale("o1").write(tmp_path), FEW_TREES
        )


def test_loss_curve_avoids_higher_order_array_functions(spark):
    # The threshold between these adjacent values is not representable in float32.
    low, high = 1 + 2.0**-23, 1 + 2.0**-22
    points = [(n, high if n % 2 else low, 0.0, "train", n % 2 * 1.0) for n in range(20)]
    df = table(spark, "id long, x double, y double, split string, label double", points)
    model = fit_trees(GBTRegressor(), df, TASK, BoostingParams(0.3, 4, 5, 2))
    curve = loss_curve(model, df, TASK, SquaredError())
    assert "lambdafunction" not in get_executed_plan(curve)
    assert sorted_rows(curve, "round", "train_loss") == [(n, 0) for n in range(1, 5)]
