"""Tests for batch scoring, checked against MLlib's row-by-row predictions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import exp

from lanecast.models.boosting import (
    BoostingParams,
    feature_values,
    feature_vector,
    fit_trees,
)
from lanecast.models.forest import Forest
from lanecast.models.nodes import extract_nodes
from lanecast.operators.importance import ModelTask, roc_auc_by_variant
from tests.comparing import settings

TASK = ModelTask("toy", ["id"], ["x", "y"], "label", roc_auc_by_variant)


def test_batch_margins_match_mllib(spark):
    # The x values are adjacent in float32, so thresholds between them need double precision.
    columns = (
        "1 + id % 7 * pow(2, -23) AS x",
        "id % 11 AS y",
        "int(id % 7 > id % 13) AS label",
    )
    df = spark.range(0, 500, 1, 2).selectExpr("id", *columns)
    model = fit_trees(GBTClassifier(), df, TASK, BoostingParams(0.3, 4, 5, 3))
    margin = Forest.of(extract_nodes(spark, model)).margin(
        feature_values(TASK.features)
    )
    probabilities = model.transform(
        df.select("*", feature_vector(TASK.features))
    ).select(1 / (1 + exp(-margin)), vector_to_array("probability")[1])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        np.testing.assert_allclose(*np.array(probabilities.collect()).T, rtol=1e-13)
