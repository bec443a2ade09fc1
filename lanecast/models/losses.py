"""Training and validation loss per boosting round, computed in a single scoring pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    posexplode_outer,
    when,
)

from lanecast.columns import TRAIN, VALIDATION
from lanecast.models.boosting import GBTModel, feature_values, num_training_tasks
from lanecast.models.forest import Forest
from lanecast.models.nodes import extract_nodes
from lanecast.operators.importance import ModelTask
from lanecast.operators.splits import training_rows, validation_rows


class Loss(Protocol):
    def prediction(self, margin: Column) -> Column:
        """Convert a raw margin (sum of leaf values) to a prediction."""

    def of(self, prediction: Column, target: Column) -> Column:
        """Return the per-row loss."""


@dataclass(frozen=True)
class LogLoss:
    """Negative log of the true label's probability, which is clipped below at `floor`."""

    floor: float = 1e-15

    def prediction(self, margin: Column) -> Column:
        return 1 / (1 + exp(-margin))

    def of(self, prediction: Column, target: Column) -> Column:
        true_label_prob = when(target == 1, prediction).otherwise(1 - prediction)
        return 0.0 - log(greatest(true_label_prob, lit(self.floor)))


class SquaredError:
    """Squared error of the raw prediction, without clipping negative values."""

    def prediction(self, margin: Column) -> Column:
        return margin

    def of(self, prediction: Column, target: Column) -> Column:
        return F.pow(prediction - target, 2)


def holdout_losses(
    predict: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    task: ModelTask,
    loss: Loss,
) -> dict[str, float | None]:
    """Return the model's `validation_loss` and the training-mean baseline's `constant_loss`."""
    target = col(task.target)
    [train_mean] = training_rows(df).agg(avg(target)).first()
    predictions = {
        "validation_loss": col("prediction"),
        "constant_loss": lit(train_mean),
    }
    loss_exprs = (
        avg(loss.of(value, target)).alias(name) for name, value in predictions.items()
    )
    return predict(validation_rows(df)).agg(*loss_exprs).first().asDict()


def loss_curve(
    model: GBTModel, df: DataFrame, task: ModelTask, loss: Loss
) -> DataFrame:
    """Return each split's row count and mean loss after every boosting round, numbered from 1.

    `df` must contain the task's features, its target and `split`. `constant_loss` is the validation
    loss of always predicting the training mean. Validation losses are null if that split is empty.
    """
    target = col(task.target)
    num_train, train_mean = training_rows(df).agg(count("*"), avg(target)).first()
    baseline_loss = loss.of(lit(train_mean).cast("double"), target)
    num_val, constant_loss = (
        validation_rows(df).agg(count("*"), avg(baseline_loss)).first()
    )

    def mean_loss(split: str) -> Column:
        return avg(when(col("split") == split, col("loss")))

    # Each row is scored once per round, so partition as for training rather than by data size.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    examples = df.repartition(
        max(num_training_tasks(num_train + num_val), parallelism), *task.keys
    )
    examples = examples.select(
        "split", target, feature_values(task.features).alias("values")
    )
    margins_df = _margins_by_round(model, examples, "split", task.target)
    losses_df = margins_df.withColumn(
        "loss", loss.of(loss.prediction(col("margin")), target)
    )
    return losses_df.groupBy(lit(task.name).alias("model"), "round").agg(
        lit(num_train).cast("long").alias("training_rows"),
        lit(num_val).cast("long").alias("validation_rows"),
        mean_loss(TRAIN).alias("train_loss"),
        mean_loss(VALIDATION).alias("validation_loss"),
        lit(constant_loss).cast("double").alias("constant_loss"),
    )


def _margins_by_round(
    model: GBTModel, examples: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one row per example and `round`, with the cumulative leaf value sum as `margin`."""
    forest = Forest.of(extract_nodes(examples.sparkSession, model))

    def accumulate_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array(list(accumulate(forest.steps(batch["values"])))).T
            offsets = np.arange(0, margins.size + 1, margins.shape[1], dtype=np.int32)
            row_margins = pa.ListArray.from_arrays(offsets, margins.ravel())
            yield batch.select(keep_cols).append_column("sums", row_margins)

    schema = examples.select(
        *keep_cols, lit(None).cast("array<double>").alias("sums")
    ).schema
    margins_df = examples.mapInArrow(accumulate_margins, schema)
    exploded_df = margins_df.select(
        *keep_cols, posexplode_outer("sums").alias("tree", "margin")
    )
    return exploded_df.select(*keep_cols, (col("tree") + 1).alias("round"), "margin")
