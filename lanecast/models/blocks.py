"""Distributed gradient boosting on rows that are binned once and cached in blocks.

Each tree level is one Spark job. Map tasks aggregate their blocks into histograms, only those are
shuffled, and the reducers choose the splits, so the driver collects a few kilobytes per task. A
training run has about a thousand such jobs, so they use the RDD API: it avoids query planning, and
each level can reuse the shuffle output of earlier levels.
"""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from lanecast.models.histograms import ROOT, Block, Booster, GrowLevelFn
from lanecast.models.nodes import Node

# Pickle task functions by value, so this package need not be installed on or shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 60_000
# Rows are repartitioned in chunks much smaller than a block to keep partitions balanced.
_CHUNKS_PER_BATCH = 8
_MAX_ROWS_PER_TASK = 10_000_000
_SENDERS_PER_RECEIVER = 32
# After this many cached versions, rebuild from the initial RDD to keep the lineage short.
_LONGEST_LINEAGE = 10
# PySpark compresses a serialised cache, which every level of every tree would have to decompress.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_MIN_IMPORTED_OBJECTS = 10_000
_SCRATCH_BYTES = 30 * 2**20


def bin_examples(
    examples: DataFrame, edges: Sequence[np.ndarray], start: float
) -> DataFrame:
    """Pickle binned `values`, `target`, `watched` and the margin `start` into `piece` chunks."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(edges, values)], np.uint8
            )
            target, is_validation = (
                col.to_numpy(zero_copy_only=False) for col in batch.columns[1:]
            )
            if np.isin(target, (0, 1)).all():
                target = target.astype(np.int8)
            arrays = (bins, target, is_validation, np.full(len(batch), start))
            n_chunks = min(_CHUNKS_PER_BATCH, len(batch))
            chunks = zip(
                *(np.array_split(array, n_chunks, axis=-1) for array in arrays)
            )
            yield pa.record_batch({"piece": [pickle.dumps(chunk) for chunk in chunks]})

    return examples.select("values", "target", "watched").mapInArrow(
        bin_batches, "piece binary"
    )


def concat_chunks(pieces: Iterable[Sequence[np.ndarray]]) -> Block:
    """Concatenate unpickled chunks into a single block."""
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*pieces)))


def train_distributed(
    booster: Booster, rows: DataFrame, count: int, trees_per_stage: int
) -> tuple[list[np.ndarray], list[float]]:
    """Run `booster` on `count` binned rows, with at least one task per core.

    The trees are independent of the task count. Margins are re-cached every `trees_per_stage`
    trees. In between, each pass applies the uncached trees on the fly.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(count / (n_cores * _MAX_ROWS_PER_TASK))
    blocks = rows.repartition(n_partitions).rdd.mapPartitions(_iter_blocks)
    with closing(_CachedExamples(blocks, trees_per_stage)) as examples:
        return booster.run(examples)


def to_preorder_nodes(
    tree: np.ndarray, edges: Sequence[np.ndarray], node_idx: int = ROOT, first: int = 0
) -> list[Node]:
    """Return the subtree rooted at `node_idx` in preorder, with node ids starting at `first`."""
    feature, last_bin, gain, value, n_rows = tree[node_idx].tolist()
    if not gain:
        return [Node(value, n_rows)]
    left = to_preorder_nodes(tree, edges, 2 * node_idx, first + 1)
    right = to_preorder_nodes(tree, edges, 2 * node_idx + 1, first + 1 + len(left))
    threshold = float(edges[feature][last_bin])
    node = Node(
        value, n_rows, feature, threshold, gain, first + 1, first + 1 + len(left)
    )
    return [node, *left, *right]


class _CachedExamples:
    """`Examples` whose blocks are cached as tuples of arrays. Spark recomputes lost partitions."""

    def __init__(self, blocks: RDD, trees_per_stage: int):
        self._first = self._latest = blocks.persist(_STORAGE_LEVEL)
        self._receivers = math.ceil(blocks.getNumPartitions() / _SENDERS_PER_RECEIVER)
        self._trees_per_stage = trees_per_stage
        self._trees: list[np.ndarray] = []
        self._uncached_trees: list[np.ndarray] = []
        self._outdated: list[RDD] = []
        self._levels: list[RDD] = []

    def total(self, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
        return sum(self._collect(self._sums_by_task(measure)))

    def search(
        self, measure: Callable[[Block], np.ndarray], deepen: GrowLevelFn
    ) -> list[np.ndarray]:
        split_sums = partial(
            _split_by_feature_range, len(self._levels), self._receivers
        )
        sums = (
            self._sums_by_task(measure)
            .flatMap(split_sums)
            .partitionBy(self._receivers, int)
        )
        self._levels.append(self._levels[-1].union(sums) if self._levels else sums)
        # All levels are already co-partitioned, so this does not trigger another shuffle.
        all_levels = self._levels[-1].partitionBy(self._receivers, int)
        return self._collect(
            all_levels.mapPartitions(partial(_build_candidate_tree, deepen))
        )

    def add(self, tree: np.ndarray) -> None:
        self._levels = []
        self._trees = [*self._trees, tree]
        self._uncached_trees = [*self._uncached_trees, tree]
        if len(self._uncached_trees) < self._trees_per_stage:
            return
        if len(self._trees) % (self._trees_per_stage * _LONGEST_LINEAGE):
            updated = self._latest.map(
                partial(_block_from_arrays, self._uncached_trees)
            )
        else:
            updated = self._first.map(partial(_block_from_arrays, self._trees))
        if self._latest is not self._first:
            self._outdated.append(self._latest)
        self._latest = updated.map(_block_to_arrays).persist(_STORAGE_LEVEL)
        self._uncached_trees = []

    def close(self) -> None:
        for cached in (self._first, self._latest, *self._outdated):
            cached.unpersist()

    def _sums_by_task(self, measure: Callable[[Block], np.ndarray]) -> RDD:
        blocks = self._latest.map(partial(_block_from_arrays, self._uncached_trees))
        return blocks.mapPartitions(partial(_sum_over_blocks, measure))

    def _collect(self, rdd: RDD) -> list[np.ndarray]:
        """Collect `rdd`, which materialises the latest cache, then unpersist the outdated RDDs."""
        results = rdd.collect()
        while self._outdated:
            self._outdated.pop().unpersist()
        return results


def _iter_blocks(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray, ...]]:
    chunks = (pickle.loads(row.piece) for row in rows)
    for first_chunk in chunks:
        buffer = [first_chunk]
        n_rows = len(first_chunk[-1])
        while n_rows < _ROWS_PER_BLOCK and (chunk := next(chunks, None)) is not None:
            buffer.append(chunk)
            n_rows += len(chunk[-1])
        yield _block_to_arrays(concat_chunks(buffer))


def _block_to_arrays(block: Block) -> tuple[np.ndarray, ...]:
    return block.bins, block.target, block.watched, block.whole_margin()


def _block_from_arrays(
    trees: Sequence[np.ndarray], arrays: Sequence[np.ndarray]
) -> Block:
    return Block(*arrays, trees)


def _sum_over_blocks(
    measure: Callable[[Block], np.ndarray], blocks: Iterable[Block]
) -> list[np.ndarray]:
    _prepare_python_worker()
    sums = sum(map(measure, blocks))
    return [sums] if np.ndim(sums) else []


def _prepare_python_worker() -> None:
    """Reduce the GC and allocation overhead that a Python worker incurs on every tree level."""
    # A full garbage collection runs after each task. Freeze imported modules so that it skips them.
    if gc.get_freeze_count() < _MIN_IMPORTED_OBJECTS:
        gc.freeze()
    # Freeing an array this large makes the allocator retain scratch memory between blocks.
    np.empty(_SCRATCH_BYTES, np.uint8)


def _split_by_feature_range(
    level: int, receivers: int, sums: np.ndarray
) -> Iterator[tuple]:
    range_size = math.ceil(len(sums) / receivers)
    for reducer_id, first_feature in enumerate(range(0, len(sums), range_size)):
        yield reducer_id, (
            level,
            first_feature,
            sums[first_feature : first_feature + range_size],
        )


def _build_candidate_tree(
    deepen: GrowLevelFn, received: Iterable[tuple]
) -> list[np.ndarray]:
    """Merge all tasks' histograms for one feature range and grow a candidate tree by one level."""
    levels, first_feature = defaultdict(float), 0
    for _, (level, first_feature, sums) in received:
        levels[level] += sums
    return (
        [deepen([levels[level] for level in sorted(levels)], first_feature)]
        if levels
        else []
    )
