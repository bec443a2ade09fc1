"""Check L2-regularized boosting against an exhaustive split search and the early stopping rule."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from lanecast import workspace
from lanecast.cli import main
from lanecast.columns import LATE
from lanecast.models import blocks, stopping
from lanecast.models.boosting import BoostingParams, feature_vector
from lanecast.models.delivery import LateDeliveryClassifier
from lanecast.models.histograms import EarlyStopping
from lanecast.models.nodes import extract_nodes
from lanecast.models.saved_build import SavedBuild
from lanecast.models.stopping import fit_with_early_stopping, with_early_stopping_split
from lanecast.operators.importance import ModelTask, roc_auc_by_variant
from lanecast.plans.fitted import early_stopping_job
from tests.comparing import defined_result, read_published_rows, sorted_rows
from tests.made_up import MarketplaceBuilder
from tests.test_models import FEW_TREES

TASK = ModelTask("toy", ["id"], ["x", "y"], "label", roc_auc_by_variant)
SETTINGS = BoostingParams(
    0.5, 60, 12, max_depth=2, l2=3.0, stopping=EarlyStopping(above_rows=100, patience=3)
)


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    x, y = rng.integers(12, size=(2, 601))
    label = rng.random(601) < x * y / 150
    return pd.DataFrame(
        {"id": range(601), "x": x * 1.0, "y": y * 1.0, "label": label * 1.0}
    )


def to_spark_df(spark, points: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(points))


def reference_boosting(
    points: pd.DataFrame, holdout: np.ndarray, is_classifier: bool
) -> tuple:
    """Return predictions and holdout losses from an exhaustive split search on unbinned rows."""
    target = points.label.to_numpy()
    mean = points.label[~holdout].mean()
    margin = np.full(
        len(points), math.log(mean / (1 - mean)) if is_classifier else mean
    )
    splits = [
        (points[name] <= value).to_numpy()
        for name in TASK.features
        for value in range(12)
    ]

    def leaf_value(mask: np.ndarray) -> float:
        return -gradient[mask & ~holdout].sum() / (
            hessian[mask & ~holdout].sum() + SETTINGS.l2
        )

    def score_split(masks: list[np.ndarray]) -> float:
        return sum(
            -gradient[mask & ~holdout].sum() * leaf_value(mask) for mask in masks
        )

    losses = []
    while True:
        predicted = 1 / (1 + np.exp(-margin)) if is_classifier else margin
        gradient = predicted - target
        hessian = predicted * (1 - predicted) if is_classifier else np.ones(len(points))
        losses.append(
            (-np.log(1 - abs(gradient)) if is_classifier else gradient**2)[
                holdout
            ].mean()
        )
        if len(losses) > 3 and not any(
            loss < losses[-4] - 1e-7 for loss in losses[-3:]
        ):
            return predicted, losses
        leaves = [np.ones(len(points), bool)]
        for _ in range(SETTINGS.max_depth):
            candidates = (
                [[mask], *([mask & s, mask & ~s] for s in splits)] for mask in leaves
            )
            valid = (
                [c for c in leaf_splits if min(sum(m & ~holdout) for m in c) >= 12]
                for leaf_splits in candidates
            )
            leaves = [
                mask
                for leaf_splits in valid
                for mask in max(leaf_splits, key=score_split)
            ]
        margin = margin + SETTINGS.learning_rate * sum(
            mask * leaf_value(mask) for mask in leaves
        )


@pytest.mark.parametrize("kind", [GBTClassificationModel, GBTRegressionModel])
def test_trees_and_losses_match_exhaustive_search_excluding_holdout(
    spark, points, kind
):
    df = to_spark_df(spark, points)
    is_classifier = kind is GBTClassificationModel
    flags = sorted_rows(
        with_early_stopping_split(df, TASK, SETTINGS, is_classifier), "id", "watched"
    )
    holdout = np.array([flag for _, flag in flags])
    expected, losses = reference_boosting(points, holdout, is_classifier)

    model, progress = fit_with_early_stopping(kind, df, TASK, SETTINGS)

    assert progress == {
        "fit_rows": 540,
        "watch_rows": 61,
        "watch_losses": pytest.approx(losses),
    }
    assert 3 < model.getNumTrees == len(losses) - 1 < SETTINGS.max_trees
    assert not is_classifier or points.label[holdout].sum() == round(
        61 * points.label.mean()
    )
    scored_df = model.transform(df.select("id", feature_vector(TASK.features)))
    actual_df = scored_df.select(
        "id", vector_to_array("probability")[1] if is_classifier else "prediction"
    )
    np.testing.assert_allclose(
        [value for _, value in sorted_rows(actual_df)], expected, atol=1e-6
    )


def test_distributed_training_matches_single_task(spark, points, monkeypatch):
    def train(df) -> tuple:
        params = replace(SETTINGS, max_trees=5)
        model, progress = fit_with_early_stopping(
            GBTClassificationModel, df, TASK, params
        )
        return extract_nodes(spark, model), progress["watch_losses"]

    nodes, losses = train(to_spark_df(spark, points))
    monkeypatch.setattr(stopping, "_ROWS_PER_TASK", 200)
    monkeypatch.setattr(stopping, "_TREES_PER_STAGE", 2)
    assert train(to_spark_df(spark, points).repartition(5)) == (
        nodes,
        pytest.approx(losses, rel=1e-12),
    )


def test_distributed_rounds_add_no_writes_and_leave_no_cached_rdds(
    spark, points, monkeypatch
):
    written_paths = []
    original_write = workspace._write_and_reopen

    def spy_write(session, df, path):
        written_paths.append(path)
        return original_write(session, df, path)

    def train(rounds: int) -> tuple:
        written_paths.clear()
        params = replace(SETTINGS, max_trees=rounds)
        model, _ = fit_with_early_stopping(
            GBTRegressionModel, to_spark_df(spark, points), TASK, params
        )
        return extract_nodes(spark, model), len(written_paths)

    monkeypatch.setattr(workspace, "_write_and_reopen", spy_write)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    single_task_result = train(4)
    monkeypatch.setattr(stopping, "_ROWS_PER_TASK", 200)
    monkeypatch.setattr(stopping, "_TREES_PER_STAGE", 1)
    monkeypatch.setattr(blocks, "_LONGEST_LINEAGE", 3)
    monkeypatch.setattr(blocks, "_SENDERS_PER_RECEIVER", 1)
    assert train(4) == single_task_result
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_training_stops_after_ten_rounds_without_improvement_above_tolerance():
    plateau = [1.0, *[1 - 0.5e-7] * 10]
    assert EarlyStopping().is_due(plateau) and not EarlyStopping().is_due(plateau[:-1])
    assert not EarlyStopping().is_due([1.0, 1 - 2e-7, *[2.0] * 9])


def test_models_follow_stopping_rule_and_beat_mean_baseline(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.1")
    results = {
        row.model: row
        for row in early_stopping_job(spark, input_dir, str(tmp_path)).collect()
    }
    for name, max_rounds in {"Late Delivery Risk": 220, "Demand Forecast": 130}.items():
        _, fit_count, holdout_count, rounds, losses, validation_loss, constant_loss = (
            results[name]
        )
        gains = {
            r: losses[r - 10] - min(losses[r - 9 : r + 1])
            for r in range(10, len(losses))
        }
        plateau_rounds = [r for r, gain in gains.items() if gain <= 1e-7]
        assert holdout_count == math.ceil((fit_count + holdout_count) / 10)
        assert rounds == len(losses) - 1 == min(plateau_rounds, default=max_rounds)
        assert validation_loss < 0.9 * constant_loss

    orders_df = spark.createDataFrame(
        defined_result(input_dir, "delivery_feature_matrix")
    )
    predictions_df = LateDeliveryClassifier.load(spark, str(tmp_path)).predict(
        orders_df
    )
    log_loss = avg(-log(1 - F.abs(col("prediction") - col(LATE))))
    by_split = sorted_rows(predictions_df.groupBy("split").agg(log_loss, count("*")))
    (_, _, train_count), (_, expected_validation_loss, _) = by_split
    delivery = results["Late Delivery Risk"]
    assert delivery.fit_rows + delivery.watch_rows == train_count
    assert delivery.validation_loss == pytest.approx(expected_validation_loss)


def test_build_command_supports_early_stopping(spark, small_sample, tmp_path):
    options = ["--parquet", "--early-stopping", "--model-dir", str(tmp_path / "model")]
    assert main(["build", small_sample, str(tmp_path), *options], spark) == 0
    demand = SavedBuild.load(spark, str(tmp_path / "model")).demand
    assert demand.trees.getNumTrees == len(demand.progress["watch_losses"]) - 1
    assert len(read_published_rows(tmp_path, "demand_forecast")) == 72 * 28
    assert any(
        float(row["importance"])
        for row in read_published_rows(tmp_path, "feature_importance")
    )


def test_small_input_skips_holdout_and_early_stopping(spark, tmp_path):
    input_dir = (
        MarketplaceBuilder()
        .sale("punctual", 0)
        .sale("late", 56, delivered=70)
        .write(tmp_path)
    )
    assert sorted_rows(early_stopping_job(spark, input_dir, training=FEW_TREES)) == [
        ("Demand Forecast", 1, 0, 3, [], *[pytest.approx(1 / 28)] * 2),
        (
            "Late Delivery Risk",
            1,
            0,
            3,
            [],
            *[pytest.approx(-math.log(1e-15), rel=0.01)] * 2,
        ),
    ]


def test_training_on_empty_input_raises(spark, points):
    with pytest.raises(ValueError, match="no rows to train the toy model"):
        fit_with_early_stopping(
            GBTRegressionModel, to_spark_df(spark, points).limit(0), TASK, SETTINGS
        )
