"""Train a gradient-boosted model, choosing the trainer by parameters and row count.

MLlib stores every row as several objects, caches new ones for each tree and scans all of them at
each level. Large inputs are therefore trained on binary `blocks` with the same algorithm: the same
thresholds for a given sample, the same splits and the same leaf values, using all rows.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from lanecast.models.blocks import bin_examples, to_preorder_nodes, train_distributed
from lanecast.models.boosting import BoostingParams, GBTModel, feature_values, fit_trees
from lanecast.models.histograms import (
    MAX_BINS,
    Booster,
    FirstOrderLogistic,
    LeastSquares,
)
from lanecast.models.nodes import build_mllib_model
from lanecast.models.stopping import TrainingSummary, fit_with_early_stopping
from lanecast.operators.importance import ModelTask

logger = logging.getLogger(__name__)

# Up to this size, job startup dominates the runtime, and MLlib's jobs start faster.
_MOST_ROWS_FOR_MLLIB = 1_000_000
_TREES_PER_STAGE = 4
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000


def train(
    kind: type[GBTModel], rows: DataFrame, task: ModelTask, params: BoostingParams
) -> tuple[GBTModel, TrainingSummary | None]:
    """Train on `rows`. The result is independent of row order, partitioning and the cluster."""
    if params.stopping:
        return fit_with_early_stopping(kind, rows, task, params)
    if params.max_bins <= MAX_BINS and (count := rows.count()) > _MOST_ROWS_FOR_MLLIB:
        return _fit_on_blocks(kind, rows, count, task, params), None
    estimator = GBTClassifier() if kind is GBTClassificationModel else GBTRegressor()
    return fit_trees(estimator, rows, task, params), None


def _fit_on_blocks(
    kind: type[GBTModel],
    rows: DataFrame,
    count: int,
    task: ModelTask,
    params: BoostingParams,
) -> GBTModel:
    examples = rows.select(
        xxhash64(lit(params.seed), *task.keys).alias("lot"),
        feature_values(task.features).cast("array<double>").alias("values"),
        col(task.target).cast("double").alias("target"),
        lit(False).alias("watched"),
    )
    sample_size = max(params.max_bins**2, _MIN_THRESHOLD_SAMPLE_ROWS)
    sample = examples.filter(pmod("lot", lit(count)) < sample_size)
    edges = _compute_split_thresholds(sample, min(params.max_bins, count))
    # MLlib starts from 0, does not shrink the first tree, and uses losses twice these objectives.
    booster = Booster(
        FirstOrderLogistic() if kind is GBTClassificationModel else LeastSquares(),
        *(2 * params.learning_rate, params.max_trees),
        *(params.max_depth, params.min_rows_per_leaf),
        l2=0.0,
        stopping=None,
        shrinks_first_tree=False,
    )
    trees, _ = train_distributed(
        booster, bin_examples(examples, edges, 0.0), count, _TREES_PER_STAGE
    )
    logger.info(
        "Fitted %d trees for the %s model on %d rows", len(trees), task.name, count
    )
    nodes = [to_preorder_nodes(tree, edges) for tree in trees]
    return build_mllib_model(rows.sparkSession, kind, nodes, len(task.features))


def _compute_split_thresholds(sample: DataFrame, num_bins: int) -> list[np.ndarray]:
    """Return each feature's midpoints between values, reduced to equal-frequency bins if needed."""

    def select_thresholds(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("value")
        values = value_counts["value"].to_numpy()
        cum_counts = value_counts["count"].to_numpy().cumsum().tolist()
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > num_bins:
            split_indices = []
            stride = cum_counts[-1] / num_bins
            target_count = stride
            for i in range(len(midpoints)):
                if abs(cum_counts[i] - target_count) < abs(
                    cum_counts[i + 1] - target_count
                ):
                    split_indices.append(i)
                    target_count += stride
            midpoints = midpoints[split_indices]
        return pa.table(
            {"feature": value_counts["feature"][:1], "thresholds": [midpoints]}
        )

    values = sample.select(posexplode("values").alias("feature", "value"))
    by_feature = values.groupBy("feature", "value").count().groupBy("feature")
    results = by_feature.applyInArrow(
        select_thresholds, "feature int, thresholds array<double>"
    ).collect()
    return [np.array(thresholds, float) for _, thresholds in sorted(results)]
