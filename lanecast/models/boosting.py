"""Distributed training of gradient-boosted trees (Friedman, 2001) with Spark MLlib."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from lanecast.models.histograms import EarlyStopping
from lanecast.operators.importance import ModelTask
from lanecast.workspace import shared_folder

logger = logging.getLogger(__name__)

GBTModel = GBTClassificationModel | GBTRegressionModel

FEATURES_COLUMN = "features"

_FLOAT32_MAX = 3.4e38

# Each tree level is a Spark job in which every task shuffles a full set of histograms.
# With this many rows, a task spends more time computing histograms than transferring them.
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    Without `stopping`, MLlib fits all `max_trees` trees on the full training set. With it, training
    uses `lanecast.models.stopping`, the only trainer that applies the `l2` penalty on leaf values.
    """

    learning_rate: float
    max_trees: int
    min_rows_per_leaf: int
    max_depth: int = 5
    max_bins: int = 255
    seed: int = 42
    l2: float = 0.0
    stopping: EarlyStopping | None = None


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(feature_values(features)).alias(FEATURES_COLUMN)


def feature_values(features: Sequence[str]) -> Column:
    """Return the features as a float32 array, clipped to the float32 range.

    Single precision masks the rounding differences in sums that depend on partitioning.
    """
    clipped = (
        f"greatest(least({name}, {_FLOAT32_MAX}), -{_FLOAT32_MAX})" for name in features
    )
    return expr(f"array({', '.join(clipped)})").cast("array<float>")


def fit_trees(
    estimator: GBTClassifier | GBTRegressor,
    rows: DataFrame,
    task: ModelTask,
    params: BoostingParams,
) -> GBTModel:
    """Fit `estimator` on `rows`. The model is independent of row order and partitioning."""
    examples = rows.select(
        xxhash64(lit(params.seed), *task.keys).alias("lot"),
        feature_vector(task.features),
        col(task.target).cast("double").alias("label"),
    )
    n_rows = examples.count()
    if n_rows == 0:
        raise ValueError(f"There are no rows to train the {task.name} model on")

    estimator.setParams(
        stepSize=params.learning_rate,
        maxIter=params.max_trees,
        minInstancesPerNode=params.min_rows_per_leaf,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    # MLlib checkpoints predictions here, so losing an executor recomputes only a few trees.
    shared_folder(rows.sparkSession)
    n_partitions = num_training_tasks(n_rows)
    model = estimator.fit(
        examples.repartition(n_partitions, "lot").sortWithinPartitions("lot")
    )
    logger.info(
        "Fitted %d trees for the %s model on %d rows",
        model.getNumTrees,
        task.name,
        n_rows,
    )
    return model


def get_used_features(trees: GBTModel, features: Sequence[str]) -> dict[str, str]:
    """Return the features used in at least one split, each mapped to its own column name."""
    importances = trees.featureImportances.toArray()
    return {
        feature: feature
        for feature, importance in zip(features, importances)
        if importance > 0
    }


def num_training_tasks(rows: int) -> int:
    """Derive the task count from the row count alone, so models are reproducible on any cluster."""
    return math.ceil(rows / _ROWS_PER_TASK)
