"""Check block-based boosting, used for large inputs, against MLlib on the same data."""

from __future__ import annotations

import gc
import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel

from lanecast.models import blocks, boosting, training
from lanecast.models.boosting import BoostingParams
from lanecast.models.histograms import Block, Booster, LocalExamples, LeastSquares
from lanecast.models.nodes import extract_nodes
from lanecast.operators.importance import ModelTask, roc_auc_by_variant

TASK = ModelTask(
    "toy", ["id"], ["fine", "coarse", "constant"], "label", roc_auc_by_variant
)
SETTINGS = BoostingParams(0.2, 6, 25, max_depth=3, max_bins=32)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    fine = rng.normal(size=2_000)
    coarse = rng.integers(9, size=2_000) * 1.0
    label = rng.random(2_000) < 0.5 + np.tanh(fine) * coarse / 25
    columns = {
        "fine": fine,
        "coarse": coarse,
        "constant": np.ones(2_000),
        "label": label * 1.0,
    }
    return spark.createDataFrame(pa.table({"id": range(2_000), **columns}))


@pytest.mark.parametrize("kind", [GBTClassificationModel, GBTRegressionModel])
def test_block_training_matches_mllib_trees(spark, points, kind, monkeypatch):
    def train(df) -> tuple[list, list]:
        trees = extract_nodes(spark, training.train(kind, df, TASK, SETTINGS)[0])
        nodes = [node for tree in trees for node in tree]
        structure = [
            (node.rows, node.feature, node.threshold, node.right) for node in nodes
        ]
        return structure, [node.value for node in nodes]

    structure, values = train(points)
    monkeypatch.setattr(training, "_MOST_ROWS_FOR_MLLIB", 100)
    monkeypatch.delattr(training, "fit_trees")
    assert train(points.repartition(3)) == (structure, pytest.approx(values, abs=1e-6))


def test_large_input_task_count_scales_with_cores_not_rows(spark, points, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 5)
    monkeypatch.setattr(training, "_MOST_ROWS_FOR_MLLIB", 100)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    training.train(
        GBTClassificationModel, points, TASK, BoostingParams(0.2, 2, 25, max_depth=2)
    )
    jobs = [
        tracker.getJobInfo(job)
        for job in set(tracker.getJobIdsForGroup()) - prior_job_ids
    ]
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numCompletedTasks for stage in stages) == sc.defaultParallelism


def test_binned_rows_are_distributed_in_chunks(spark):
    columns = (
        "array(double(id % 3)) AS values",
        "double(id) AS target",
        "id % 2 = 0 AS watched",
    )
    df = spark.range(0, 5_000, 1, 2).selectExpr(*columns)
    chunks = blocks.bin_examples(df, [np.array([0.5, 1.5])], 0.25).collect()
    assert len(chunks) <= 20
    block = blocks.concat_chunks(pickle.loads(chunk) for (chunk,) in chunks)
    assert block.target.tolist() == list(range(5_000)) and set(block.margin) == {0.25}
    assert (block.bins == block.target % 3).all() and (
        block.watched != block.target % 2
    ).all()


def test_histograms_apply_pending_trees_only_to_rows_in_requested_nodes(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(200, size=(3, 1_000), dtype=np.uint8)
    arrays = (
        bins,
        (bins[0] > 170) + rng.random(1_000),
        np.zeros(1_000, bool),
        np.zeros(1_000),
    )
    examples = LocalExamples(Block(*arrays))
    trees, _ = Booster(LeastSquares(), 0.1, 3, 1, 5, l2=0.0, stopping=None).run(
        examples
    )
    expected = examples.block.histograms(LeastSquares(), trees[0], [3])

    rows_per_traversal = []
    original_leaves = Block._leaves

    def spy_leaves(block, tree):
        rows_per_traversal.append(len(block.target))
        return original_leaves(block, tree)

    monkeypatch.setattr(Block, "_leaves", spy_leaves)
    actual = blocks._block_from_arrays(trees, arrays).histograms(
        LeastSquares(), trees[0], [3]
    )
    assert (actual == expected).all()
    assert rows_per_traversal == [1_000, *[(bins[0] > 170).sum()] * 3]


def test_gc_skips_imported_modules_after_block_aggregation(spark):
    sum_over_blocks = blocks._sum_over_blocks

    def gc_tracks_numpy_after_sum(_) -> bool:
        gc.unfreeze()
        sum_over_blocks(len, [])
        return any(obj is np for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([0], 1).map(
        gc_tracks_numpy_after_sum
    ).collect() == [False]
