"""Check the classifier's batched permutation importance against row-by-row scoring."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from lanecast import workspace
from lanecast.columns import LATE
from lanecast.models.boosting import BoostingParams, fit_trees
from lanecast.models.delivery import DELIVERY_TASK, LateDeliveryClassifier
from lanecast.operators import importance, packed_scores
from lanecast.operators.delivery_features import DELIVERY_FEATURES, OrderFeatureEncoder
from tests.comparing import to_dict, settings

ORDERS = 600


@pytest.fixture(scope="module")
def orders(spark):
    rng = np.random.default_rng(5)
    columns = {name: rng.integers(6, size=ORDERS) / 3 for name in DELIVERY_FEATURES}
    columns["total_price"] = np.ones(ORDERS)
    late = rng.random(ORDERS) < 0.7 - columns["promised_lead_days"] / 3
    return spark.createDataFrame(
        pa.table({"order_id": range(ORDERS), **columns, LATE: late * 1})
    )


@pytest.fixture(scope="module")
def model(spark, orders):
    trees = fit_trees(
        GBTClassifier(), orders, DELIVERY_TASK, BoostingParams(0.3, 3, 5, 4)
    )
    return LateDeliveryClassifier({}, OrderFeatureEncoder(spark.range(0), {}), trees)


def importances(df, model) -> dict:
    importance_df = importance.permutation_importance(df, DELIVERY_TASK, model)
    return to_dict(importance_df, "feature", "importance")


def test_batched_importance_equals_row_wise_importance(
    spark, orders, model, monkeypatch
):
    expected = importances(
        orders, SimpleNamespace(inputs=model.inputs, predict=model.predict)
    )
    assert expected["promised_lead_days"] > 0.1 and expected["total_price"] == 0
    assert importances(orders, model) == expected

    monkeypatch.setattr(packed_scores, "_SCORES_PER_RANGE", 90)
    monkeypatch.setattr(importance, "_SEATS_AT_ONCE", 20)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert importances(orders.repartition(5), model) == expected


def test_permutation_scores_are_not_staged_as_rows(orders, model, monkeypatch):
    staged_dfs = []
    original_write = workspace._write_and_reopen

    def spy_write(session, df, path):
        staged_dfs.append(original_write(session, df, path))
        return staged_dfs[-1]

    monkeypatch.setattr(workspace, "_write_and_reopen", spy_write)
    importances(orders, model)
    assert sum(df.count() for df in staged_dfs) == (importance.REPEATS + 1) * ORDERS


@pytest.mark.parametrize("kept", [f"{LATE} = 0", f"{LATE} = 1", "false"])
def test_importance_is_undefined_without_both_classes(orders, model, kept):
    assert importances(orders.filter(kept), model) == dict.fromkeys(DELIVERY_FEATURES)
