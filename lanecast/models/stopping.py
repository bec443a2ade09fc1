"""Gradient boosting with mean initialisation, L2 leaf regularisation and early stopping.

MLlib's trainer offers none of the three, so trees are built with `histograms`. The data is binned
once and distributed across the cluster as `blocks`, with one Spark job per tree level. A dataset
small enough for a single task avoids the per-level jobs: that task runs all boosting rounds and
produces the same result. In both cases the trees are converted to an MLlib model.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Iterator, Sequence
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from lanecast.models.blocks import (
    bin_examples,
    to_preorder_nodes,
    concat_chunks,
    train_distributed,
)
from lanecast.models.boosting import BoostingParams, GBTModel, feature_values
from lanecast.models.histograms import (
    MAX_BINS,
    NODE_DTYPE,
    Booster,
    LocalExamples,
    LeastSquares,
    Logistic,
)
from lanecast.models.nodes import build_mllib_model
from lanecast.operators.importance import ModelTask
from lanecast.operators.ranking import with_position_within
from lanecast.workspace import staging_scope

logger = logging.getLogger(__name__)

_ROWS_PER_TASK = 100_000
# Bin edges are exact quantiles of a hash-based sample of about this size, applied to all rows.
_BIN_EDGE_SAMPLE_ROWS = 200_000
# Margins are cached every this many trees. In between, each pass adds the newer trees on the fly.
_TREES_PER_STAGE = 4


class TrainingSummary(TypedDict):
    """Training metrics. Validation losses (`watch_losses`), if any, start before the first tree."""

    fit_rows: int
    watch_rows: int
    watch_losses: Sequence[float]


def fit_with_early_stopping(
    kind: type[GBTModel], rows: DataFrame, task: ModelTask, params: BoostingParams
) -> tuple[GBTModel, TrainingSummary]:
    """Train on `rows` using `params.stopping`, independently of row order and partitioning."""
    is_classifier = kind is GBTClassificationModel
    objective = Logistic() if is_classifier else LeastSquares()
    with staging_scope():
        examples_df = with_early_stopping_split(
            rows, task, params, by_target=is_classifier
        )
        is_train = ~col("watched")
        train_count, validation_count, target_mean = examples_df.agg(
            count_if(is_train), count_if("watched"), avg(when(is_train, col("target")))
        ).first()
        if train_count == 0:
            raise ValueError(f"There are no rows to train the {task.name} model on")

        bin_edges = _compute_bin_edges(
            examples_df.filter(is_train), train_count, min(params.max_bins, MAX_BINS)
        )
        binned_df = bin_examples(examples_df, bin_edges, objective.start(target_mean))
        booster = Booster(
            objective,
            *(params.learning_rate, params.max_trees, params.max_depth),
            *(params.min_rows_per_leaf, params.l2),
            params.stopping if validation_count else None,
        )
        if train_count + validation_count <= _ROWS_PER_TASK:
            trees, losses = _train_in_single_task(booster, binned_df.repartition(1))
        else:
            trees, losses = train_distributed(
                booster, binned_df, train_count + validation_count, _TREES_PER_STAGE
            )

    logger.info(
        "Fitted %d trees for the %s model on %d rows",
        len(trees),
        task.name,
        train_count,
    )
    trees[0]["value"] += objective.start(target_mean)
    nodes = [to_preorder_nodes(tree, bin_edges) for tree in trees]
    model = build_mllib_model(rows.sparkSession, kind, nodes, len(task.features))
    return model, TrainingSummary(
        fit_rows=train_count, watch_rows=validation_count, watch_losses=losses
    )


def with_early_stopping_split(
    rows: DataFrame, task: ModelTask, params: BoostingParams, by_target: bool
) -> DataFrame:
    """Return each row's keys, hash (`lot`), `values`, `target` and validation flag (`watched`).

    Exactly the validation percentage of rows, rounded up, is sampled by hash. With `by_target`, the
    split is stratified to preserve the proportion of rows with target 1 as closely as possible.
    """
    examples_df = rows.select(
        *task.keys,
        xxhash64(lit(params.seed), *task.keys).alias("lot"),
        feature_values(task.features).cast("array<double>").alias("values"),
        col(task.target).cast("double").alias("target"),
        (lit(by_target) & (col(task.target) == 1)).alias("stratum"),
    )
    ranked_df = with_position_within(examples_df, "stratum", ["lot", *task.keys])
    total_count, positive_count = ranked_df.agg(count("*"), count_if("stratum")).first()
    stopping = params.stopping
    validation_count = (
        -(-total_count * stopping.watched_percent // 100)
        if total_count > stopping.above_rows
        else 0
    )
    positive_quota = round(validation_count * positive_count / max(total_count, 1))
    quota = when(col("stratum"), positive_quota).otherwise(
        validation_count - positive_quota
    )
    return ranked_df.withColumn("watched", col("position") <= quota).drop(
        "stratum", "position"
    )


def _compute_bin_edges(
    train_df: DataFrame, rows: int, num_bins: int
) -> list[np.ndarray]:
    """Return each feature's bin upper bounds in ascending order, excluding the last bin."""
    sample_df = train_df.filter(pmod("lot", lit(rows)) < _BIN_EDGE_SAMPLE_ROWS)
    probabilities = expr(
        f"array({', '.join(f'{i / num_bins}d' for i in range(1, num_bins))})"
    )
    by_feature = sample_df.select(
        posexplode("values").alias("feature", "value")
    ).groupBy("feature")
    quantiles = sorted(by_feature.agg(percentile("value", probabilities)).collect())
    return [np.unique(edges) for _, edges in quantiles]


def _train_in_single_task(
    booster: Booster, rows: DataFrame
) -> tuple[list[np.ndarray], list[float]]:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pickle.loads(chunk)
            for batch in batches
            for chunk in batch["piece"].to_pylist()
        )
        trees, losses = booster.run(LocalExamples(concat_chunks(chunks)))
        serialized_trees = [tree.tobytes() for tree in trees]
        yield pa.record_batch(
            {"trees": [serialized_trees], "losses": [np.array(losses, float)]}
        )

    [result] = rows.mapInArrow(
        train_partition, "trees array<binary>, losses array<double>"
    ).collect()
    return [
        np.frombuffer(tree, NODE_DTYPE).copy() for tree in result.trees
    ], result.losses
