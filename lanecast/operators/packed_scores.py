"""Exact ROC AUC for many score variants, without materializing a Spark row per score.

Each task sorts a batch's scores, counts the distinct values and range-partitions them. Each range
is shuffled as a packet: one row of binary-packed scores and counts. Packets are grouped by variant
and range to count concordant pairs within the range. Cross-range pairs are derived from the
per-range class counts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile_approx, try_divide

# Pickle task functions by value so this package need not be installed on or shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a task's record batches to (labels, scores) pairs, where scores has one row per variant.
ScoringFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

_SCORES_PER_RANGE = 500_000
_SAMPLES_PER_RANGE = 50

_PACKED_SCORES_SCHEMA = (
    "variant long, range long, label long, scores binary, counts binary"
)
_RANGE_COUNTS_SCHEMA = (
    "variant long, range long, positives long, negatives long, well_ranked double"
)


def compute_variant_roc_auc(
    sample_fn: Callable[[int], DataFrame], cases: int, scoring_fn: ScoringFn
) -> DataFrame:
    """Compute `roc_auc` over all `cases` for each zero-based `variant`; null if a class is absent.

    `sample_fn(n)` returns the input to `scoring_fn` for the first n cases in a random order. A
    small sample sets the range bounds, which only balance the ranges and do not affect the result.
    """
    num_ranges = math.ceil(cases / _SCORES_PER_RANGE)
    range_bounds = (
        _compute_range_bounds(
            sample_fn(num_ranges * _SAMPLES_PER_RANGE), num_ranges, scoring_fn
        )
        if num_ranges > 1
        else {}
    )

    def score_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, scores in scoring_fn(batches):
            if packets := list(_pack_scores(labels, scores, range_bounds)):
                yield pa.RecordBatch.from_pylist(packets)

    packed_df = sample_fn(cases).mapInArrow(score_and_pack, _PACKED_SCORES_SCHEMA)
    range_counts_df = packed_df.groupBy("variant", "range").applyInArrow(
        _count_concordant_pairs, _RANGE_COUNTS_SCHEMA
    )
    descending_window = Window.partitionBy("variant").orderBy(desc("range"))
    positives_above = F.sum("positives").over(descending_window) - col("positives")
    cross_range_pairs = positives_above.cast("double") * col("negatives")
    by_variant = range_counts_df.withColumn(
        "well_ranked", col("well_ranked") + cross_range_pairs
    ).groupBy("variant")
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return by_variant.agg(
        try_divide(F.sum("well_ranked"), total_pairs).alias("roc_auc")
    )


def _compute_range_bounds(
    sample_df: DataFrame, num_ranges: int, scoring_fn: ScoringFn
) -> dict[int, list[float]]:
    """Return the lower bound of every score range except the first, keyed by variant."""

    def score_and_flatten(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, scores in scoring_fn(batches):
            variants = np.arange(len(scores)).repeat(scores.shape[1])
            yield pa.record_batch({"variant": variants, "score": scores.ravel()})

    by_variant = sample_df.mapInArrow(
        score_and_flatten, "variant long, score double"
    ).groupBy("variant")
    probabilities = [step / num_ranges for step in range(1, num_ranges)]
    return dict(by_variant.agg(percentile_approx("score", probabilities)).collect())


def _pack_scores(
    labels: np.ndarray, scores: np.ndarray, range_bounds: dict[int, list[float]]
) -> Iterator[dict]:
    for label in (0, 1):
        label_indices = np.flatnonzero(labels == label)
        for variant, variant_scores in enumerate(scores):
            unique_scores, counts = np.unique(
                variant_scores.take(label_indices), return_counts=True
            )
            offsets = [
                0,
                *unique_scores.searchsorted(range_bounds.get(variant, [])),
                len(unique_scores),
            ]
            for range_id, (start, end) in enumerate(pairwise(offsets)):
                if start < end:
                    yield {
                        "variant": variant,
                        "range": range_id,
                        "label": label,
                        "scores": unique_scores[start:end].tobytes(),
                        "counts": counts[start:end].astype(np.int32).tobytes(),
                    }


def _count_concordant_pairs(packets: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in one range.

    A pair is concordant if the positive scores higher than the negative. Ties count as 0.5.
    """

    def unpack_scores(label: int) -> tuple[np.ndarray, np.ndarray]:
        label_packets = packets.filter(packets["label"].to_numpy() == label)
        scores, counts = (
            b"".join(label_packets[name].to_pylist()) for name in ("scores", "counts")
        )
        return np.frombuffer(scores, np.float64), np.frombuffer(counts, np.int32)

    (negative_scores, negative_counts), (positive_scores, positive_counts) = (
        unpack_scores(0),
        unpack_scores(1),
    )
    sort_indices = positive_scores.argsort()
    positive_scores = positive_scores[sort_indices]
    positive_suffix_sums = positive_counts.sum() - np.append(
        0.0, positive_counts[sort_indices].cumsum()
    )
    positives_at_or_above, positives_above = (
        positive_suffix_sums.take(positive_scores.searchsorted(negative_scores, side))
        for side in ("left", "right")
    )
    counts = {
        "positives": [int(positive_counts.sum())],
        "negatives": [int(negative_counts.sum())],
        "well_ranked": [
            float(
                (negative_counts * (positives_at_or_above + positives_above)).sum() / 2
            )
        ],
    }
    return pa.table({name: packets[name][:1] for name in ("variant", "range")} | counts)
