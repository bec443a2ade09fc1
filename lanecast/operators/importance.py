"""Permutation importance: the drop in model score when one feature is permuted (Breiman, 2001).

The full holdout set is used. Rows are paired by position across two hash orderings, giving a
uniform permutation that depends on the seed and keys but not on partitioning. All permuted
variants of all rows are then scored in a single pass. For a `BatchClassifier`, the variants are
only materialized as arrays inside the Spark tasks of that pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lanecast.functions.numeric import clip_lower
from lanecast.operators.demand_features import DEMAND_FEATURES
from lanecast.operators.evaluation import absolute_error, ranking_metrics
from lanecast.operators.packed_scores import compute_variant_roc_auc
from lanecast.operators.ranking import top_n, with_position
from lanecast.operators.reshaping import explode_variants

REPEATS = 3
SEED = 42

_BASELINE_VARIANT = -1
_POSITIONS_PER_TASK = 100_000
_SEATS_AT_ONCE = 20_000


class Predictor(Protocol):
    @property
    def inputs(self) -> Mapping[str, str]:
        """Mapping from each feature that can affect a prediction to its input column."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `prediction`, which depends only on the columns named in `inputs`."""


@runtime_checkable
class BatchClassifier(Protocol):
    """A `Predictor` that can score all permuted variants of a batch of rows in one call."""

    def feature_array(self) -> Column:
        """Return an array column of all features in the model's input format."""

    def shuffle_scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an executor-side function that computes predictions shaped (variant, row).

        It takes the original values shaped (feature, row) and the permuted values shaped (feature,
        repeat, row). The baseline variant comes first, then all repeats of each of the `inputs`.
        """


@dataclass(frozen=True)
class ModelTask:
    """A prediction task's key columns, features, target and evaluation metric."""

    name: str
    keys: Sequence[str]
    features: Sequence[str]
    target: str
    quality: Callable[[DataFrame, str], DataFrame]


def roc_auc_by_variant(predicted: DataFrame, target: str) -> DataFrame:
    metrics = ranking_metrics(predicted, "variant", "prediction", target)
    return metrics.select("variant", col("roc_auc").alias("quality"))


def negative_error_by_variant(predicted: DataFrame, target: str) -> DataFrame:
    error = absolute_error(col(target), col("prediction"))
    return predicted.groupBy("variant").agg((-avg(error)).alias("quality"))


def permutation_importance(
    holdout: DataFrame,
    task: ModelTask,
    model: Predictor,
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per task feature by descending importance, with its rank in `position`.

    `importance` is the mean drop in score across repeats. It may be negative, is exactly 0 for
    features the model does not use, and is null when the metric is undefined.
    """
    used_features = list(model.inputs)
    if isinstance(model, BatchClassifier) and task.quality is roc_auc_by_variant:
        metrics = _roc_auc_in_batches(holdout, task, model, repeats, seed)
    else:
        variants = build_permuted_variants(
            holdout, task, list(model.inputs.values()), repeats, seed
        )
        unused_cols = {
            name: lit(0.0) for name in task.features if name not in used_features
        }
        metrics = task.quality(
            model.predict(variants.withColumns(unused_cols)), task.target
        )
    score_by_variant = map_from_entries(collect_list(struct("variant", "quality")))

    scores = col("quality")

    def compute_importance(feature: str) -> Column:
        start = (
            used_features.index(feature) * repeats if feature in used_features else None
        )
        variant_ids = (
            [_BASELINE_VARIANT] if start is None else range(start, start + repeats)
        )
        return sum(scores[_BASELINE_VARIANT] - scores[i] for i in variant_ids) / len(
            variant_ids
        )

    rows = (
        {
            "model": lit(task.name),
            "feature": lit(name),
            "importance": compute_importance(name),
        }
        for name in task.features
    )
    importances = explode_variants(
        metrics.agg(score_by_variant.alias("quality")), *rows
    )
    return top_n(importances, ["-importance", "feature"], len(task.features))


def build_permuted_variants(
    rows: DataFrame, task: ModelTask, columns: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return the baseline rows, plus one copy per column and repeat with that column permuted.

    The baseline is variant -1. Variant `i * repeats + r` is repeat `r` of column `i`, both 0-based.
    """
    indexed, row_count = _assign_permutation_positions(
        rows, task, struct(task.target, *columns), repeats, seed
    )
    baseline = indexed.filter(col("draw") == repeats).select(
        "seat", col("values").alias("own")
    )
    permutations = indexed.filter(col("draw") < repeats).select(
        "seat", "draw", "values"
    )
    # Each pair is scored once per column, so use more partitions than the data size suggests.
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _POSITIONS_PER_TASK
    )
    pairs = baseline.join(permutations.repartition(num_partitions, "seat"), "seat")

    repeat, col_idx = col("draw"), col("column")
    indexes = sequence(lit(_BASELINE_VARIANT), lit(len(columns) - 1))
    indexes_to_score = F.filter(
        indexes, lambda index: (index != _BASELINE_VARIANT) | (repeat == 0)
    )
    variant = when(col_idx == _BASELINE_VARIANT, _BASELINE_VARIANT).otherwise(
        col_idx * repeats + repeat
    )
    original, permuted = col("own"), col("values")
    return pairs.withColumn("column", explode(indexes_to_score)).select(
        variant.alias("variant"),
        original[task.target].alias(task.target),
        *(
            when(col_idx == index, permuted[name]).otherwise(original[name]).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _assign_permutation_positions(
    rows: DataFrame, task: ModelTask, values: Column, repeats: int, seed: int
) -> tuple[DataFrame, int]:
    """Assign each row's `values` a 1-based position (`seat`) in every permutation (`draw`).

    The last permutation is the baseline ordering. Each of the others supplies replacement values
    for the baseline row at the same position. Returns the indexed rows and the input row count.
    """
    permutation_id = explode(sequence(lit(0), lit(repeats))).alias("draw")
    exploded = rows.select(*task.keys, values.alias("values"), permutation_id)
    exploded = exploded.withColumn("lot", xxhash64(lit(seed), "draw", *task.keys))
    indexed = with_position(exploded, ["draw", "lot", *task.keys])
    row_count = indexed.count() // (repeats + 1)
    permutation_position = col("position") - col("draw").cast("long") * row_count
    return indexed.withColumn("seat", permutation_position), row_count


def _roc_auc_in_batches(
    rows: DataFrame, task: ModelTask, model: BatchClassifier, repeats: int, seed: int
) -> DataFrame:
    """Compute `roc_auc_by_variant` without materializing the `build_permuted_variants` rows."""
    values = struct(
        col(task.target).alias("label"), model.feature_array().alias("features")
    )
    indexed, row_count = _assign_permutation_positions(
        rows, task, values, repeats, seed
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    scorer = model.shuffle_scorer()
    num_perms = repeats + 1

    def build_scoring_input(limit: int) -> DataFrame:
        subset = indexed.filter(col("seat") <= limit).select("seat", "draw", "values.*")
        num_partitions = parallelism * math.ceil(
            max(limit, 1) / (parallelism * _POSITIONS_PER_TASK)
        )
        colocated = subset.repartition(num_partitions, "seat").sortWithinPartitions(
            "seat", "draw"
        )
        return colocated.select("label", "features")

    def score_batch(aligned_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        labels = aligned_batch["label"].to_numpy(zero_copy_only=False)[
            repeats::num_perms
        ]
        by_position = (
            aligned_batch["features"]
            .flatten()
            .to_numpy()
            .reshape(len(labels), num_perms, -1)
        )
        by_feature = by_position.T.copy()
        return labels, scorer(by_feature[:, repeats], by_feature[:, :repeats])

    def score_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                complete_positions := sum(map(len, buffer)) // num_perms
            ) >= _SEATS_AT_ONCE:
                combined = pa.concat_batches(buffer)
                yield score_batch(combined[: complete_positions * num_perms])
                buffer = [combined[complete_positions * num_perms :]]
        if sum(map(len, buffer)):
            yield score_batch(pa.concat_batches(buffer))

    metrics = compute_variant_roc_auc(build_scoring_input, row_count, score_batches)
    variant = (col("variant") + _BASELINE_VARIANT).cast("int")
    return metrics.select(variant.alias("variant"), col("roc_auc").alias("quality"))


def combine_importances(demand: DataFrame, delivery: DataFrame) -> DataFrame:
    """Union both models' importances, one row per feature, numbering demand rows first."""
    offset_delivery = delivery.withColumn(
        "position", col("position") + len(DEMAND_FEATURES)
    )
    return demand.unionByName(offset_delivery)


def with_relative_importance(importances: DataFrame) -> DataFrame:
    """Add `relative_pct`, a chart bar length between 2 and 100, to stored importances."""
    magnitude = F.abs(zeroifnull("importance"))
    max_magnitude = importances.agg(clip_lower(F.max(magnitude), 0.001)).scalar()
    return importances.withColumn(
        "relative_pct", clip_lower(100 * magnitude / max_magnitude, 2)
    )
