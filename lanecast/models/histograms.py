"""Histogram-based Newton boosting: per-task histogram computation and tree construction.

Trees grow level-wise. Each level needs only row counts, gradients and Hessians, summed per node,
feature and bin. Rows can therefore be partitioned arbitrarily, as long as `Examples` aggregates
the results from every block. Histograms are computed only for the smaller of two siblings; the
other's are derived by subtraction from the parent.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on or shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
ROOT = 1
# A tree is an array of these records, where node n has children 2n and 2n + 1. Leaves have gain 0.
NODE_DTYPE = np.dtype(
    [("feature", int), ("bin", int), ("gain", float), ("value", float), ("rows", int)]
)

_GRADIENT, _HESSIAN, _ROWS = range(3)
_MIN_HESSIAN = 1e-3
_MIN_PROBABILITY = 1e-15
# Sums of integer multiples of this step are exact, so trees do not depend on row partitioning.
_QUANTIZATION_STEP = 2.0**-24


class Logistic:
    """Binary log loss objective, where margins are log-odds."""

    def start(self, mean: float) -> float:
        mean = min(max(mean, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
        return math.log(mean / (1 - mean))

    def derivatives(self, margin: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        probability = (1 + np.tanh(margin / 2)) / 2
        return [probability - target, probability * (1 - probability)]

    def loss(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.logaddexp(0, margin * (1 - 2 * target)), -math.log(_MIN_PROBABILITY)
        )


class FirstOrderLogistic(Logistic):
    """Log loss with the Hessian fixed at p = 0.5, so leaf values scale with the mean residual."""

    def derivatives(self, margin: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        return [(1 + np.tanh(margin / 2)) / 2 - target, np.array(0.25)]


class LeastSquares:
    """Squared error objective, where margins are the predictions."""

    def start(self, mean: float) -> float:
        return mean

    def derivatives(self, margin: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        return [margin - target, np.array(1.0)]

    def loss(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (margin - target) ** 2


Objective = Logistic | LeastSquares
# Grows a tree by one level, given a feature range's histograms for all levels so far and the
# index of its first feature.
GrowLevelFn = Callable[[Sequence[np.ndarray], int], np.ndarray]


class Examples(Protocol):
    def total(self, stats_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply `stats_fn` to every block and sum the resulting matrices."""

    def search(
        self, stats_fn: Callable[[Block], np.ndarray], grow_fn: GrowLevelFn
    ) -> Sequence[np.ndarray]:
        """Compute the next level's histograms and call `grow_fn` for each feature range."""

    def add(self, tree: np.ndarray) -> None:
        """Update each row's margin with its leaf value from `tree`."""


@dataclass
class Block:
    """Block of binned rows. `bins` has shape (feature, row); `margin` excludes `later_trees`."""

    bins: np.ndarray
    target: np.ndarray
    watched: np.ndarray
    margin: np.ndarray
    later_trees: Sequence[np.ndarray] = ()

    def add(self, tree: np.ndarray) -> None:
        self.later_trees = [*self.later_trees, tree]
        self.margin, self.later_trees = self.whole_margin(), ()

    def whole_margin(self) -> np.ndarray:
        tree_outputs = (
            tree["value"].take(self._leaves(tree)) for tree in self.later_trees
        )
        return sum(tree_outputs, self.margin)

    def watch_loss(self, objective: Objective) -> np.ndarray:
        """Return the total loss and count of the rows held out for early stopping."""
        eval_block = self._part(np.flatnonzero(self.watched))
        losses = objective.loss(eval_block.whole_margin(), eval_block.target)
        return np.array([[losses.sum(), len(losses)]])

    def histograms(
        self, objective: Objective, tree: np.ndarray, nodes: Sequence[int]
    ) -> np.ndarray:
        """Compute gradient, Hessian and count histograms for the leaves in `nodes`.

        Early stopping rows are excluded. The result has shape (feature, statistic, node, bin).
        """
        block = self
        offsets = np.intp(0)
        size = len(nodes) * MAX_BINS
        if ROOT not in nodes or self.watched.any():
            leaves = self._leaves(tree) * ~self.watched
            node_rows = [np.flatnonzero(leaves == node) for node in nodes]
            block = self._part(np.concatenate(node_rows))
            offsets = np.repeat(
                np.arange(0, size, MAX_BINS), [len(rows) for rows in node_rows]
            )
        derivatives = objective.derivatives(block.whole_margin(), block.target)
        gradient, hessian = (
            np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            for values in derivatives
        )
        # Count rows in the imaginary part to accumulate gradients and counts in a single pass.
        packed = gradient + 1j
        histograms = np.empty((len(self.bins), 3, size))
        for hist, bins in zip(histograms, block.bins):
            bin_ids = offsets + bins
            packed_sums = np.zeros(size, complex)
            np.add.at(packed_sums, bin_ids, packed)
            hist[_GRADIENT], hist[_ROWS] = packed_sums.real, packed_sums.imag
            per_row = np.ndim(hessian)
            hist[_HESSIAN] = (
                np.bincount(bin_ids, hessian, size)
                if per_row
                else hessian * hist[_ROWS]
            )
        return histograms.reshape(len(self.bins), 3, len(nodes), MAX_BINS)

    def _part(self, row_indices: np.ndarray) -> Block:
        arrays = (self.bins, self.target, self.watched, self.margin)
        return Block(
            *(array.take(row_indices, axis=-1) for array in arrays), self.later_trees
        )

    def _leaves(self, tree: np.ndarray) -> np.ndarray:
        nodes = tree.tolist()
        index_type = np.min_scalar_type(len(tree) - 1).type

        def traverse(node: int) -> np.ndarray:
            feature, split_bin, gain, *_ = nodes[node]
            if not gain:
                return index_type(node)
            return branchless_where(
                self.bins[feature] > split_bin,
                traverse(2 * node + 1),
                traverse(2 * node),
            )

        return np.broadcast_to(traverse(ROOT), len(self.target))


def branchless_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Select between small integers like `np.where`, but without branching on each element."""
    return if_false ^ (condition.view(np.uint8) * (if_true ^ if_false))


@dataclass
class LocalExamples:
    """In-memory `Examples` implementation for training within a single task."""

    block: Block
    levels: list[np.ndarray] = field(default_factory=list)

    def total(self, stats_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        return stats_fn(self.block)

    def search(
        self, stats_fn: Callable[[Block], np.ndarray], grow_fn: GrowLevelFn
    ) -> list[np.ndarray]:
        self.levels.append(stats_fn(self.block))
        return [grow_fn(self.levels, 0)]

    def add(self, tree: np.ndarray) -> None:
        self.block.add(tree)
        self.levels = []


@dataclass(frozen=True)
class EarlyStopping:
    """Early stopping settings: when to hold out training rows for evaluation, and when to stop."""

    watched_percent: int = 10
    above_rows: int = 10_000
    patience: int = 10
    tolerance: float = 1e-7

    def is_due(self, losses: list[float]) -> bool:
        """Return whether none of the last `patience` rounds improved on the round before them."""
        if len(losses) <= self.patience:
            return False
        return (
            min(losses[-self.patience :]) >= losses[-self.patience - 1] - self.tolerance
        )


@dataclass(frozen=True)
class Booster:
    objective: Objective
    learning_rate: float
    max_trees: int
    max_depth: int
    min_rows_per_leaf: int
    l2: float
    stopping: EarlyStopping | None
    shrinks_first_tree: bool = True

    def run(self, examples: Examples) -> tuple[list[np.ndarray], list[float]]:
        """Train the ensemble and return its trees and early stopping loss history.

        If `stopping` is set, the mean held-out loss is recorded before each tree and at the end.
        """
        trees, losses = [], []
        while True:
            if self.stopping:
                [(loss, num_rows)] = examples.total(
                    lambda block: block.watch_loss(self.objective)
                )
                losses.append(float(loss / num_rows))
            if len(trees) == self.max_trees or (
                self.stopping and self.stopping.is_due(losses)
            ):
                return trees, losses
            shrink = trees or self.shrinks_first_tree
            trees.append(
                (self if shrink else replace(self, learning_rate=1.0))._grow(examples)
            )
            examples.add(trees[-1])

    def _grow(self, examples: Examples) -> np.ndarray:
        tree = np.zeros(2 ** (self.max_depth + 1), NODE_DTYPE)
        for level in range(self.max_depth):
            if not (nodes := _get_histogram_nodes(tree, level)):
                break
            stats_fn = partial(
                Block.histograms, objective=self.objective, tree=tree, nodes=nodes
            )
            candidates = examples.search(stats_fn, partial(self._deepened, tree))
            tree = tree.copy()
            for node in range(2**level, 2 ** (level + 1)):
                ids = [node, 2 * node, 2 * node + 1]
                tree[ids] = candidates[
                    np.argmax([c["gain"][node] for c in candidates])
                ][ids]
        return tree

    def _deepened(
        self, tree: np.ndarray, level_hists: Sequence[np.ndarray], feature_offset: int
    ) -> np.ndarray:
        node_hists = {}
        for level, histograms in enumerate(level_hists):
            parent_hists, node_hists = node_hists, {}
            for idx, node in enumerate(_get_histogram_nodes(tree, level)):
                node_hists[node] = histograms[:, :, idx]
                if node != ROOT:
                    node_hists[node ^ 1] = parent_hists[node // 2] - node_hists[node]
        tree = tree.copy()
        for node, hist in node_hists.items():
            self._split(tree, node, hist.swapaxes(0, 1).cumsum(axis=-1), feature_offset)
        return tree

    def _split(
        self, tree: np.ndarray, node: int, left: np.ndarray, feature_offset: int
    ) -> None:
        """Apply the node's best split if its gain is positive. `left` holds cumulative bin sums."""
        total = left[:, 0, -1]
        if total[_ROWS] == 0:
            return
        self._settle(tree, node, total)
        right = total[:, None, None] - left
        min_sums = np.minimum(left, right)
        valid = (min_sums[_ROWS] >= self.min_rows_per_leaf) & (
            min_sums[_HESSIAN] >= _MIN_HESSIAN
        )
        gains = np.where(
            valid, self._merit(left) + self._merit(right) - self._merit(total), 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] > 0:
            tree["feature"][node], tree["bin"][node], tree["gain"][node] = (
                *best,
                gains[best],
            )
            tree["feature"][node] += feature_offset
            self._settle(tree, 2 * node, left[:, *best])
            self._settle(tree, 2 * node + 1, right[:, *best])

    def _settle(self, tree: np.ndarray, node: int, sums: np.ndarray) -> None:
        tree["value"][node], tree["rows"][node] = (
            self.learning_rate * self._step(sums),
            sums[_ROWS],
        )

    def _step(self, sums: np.ndarray) -> np.ndarray:
        return -sums[_GRADIENT] / np.maximum(sums[_HESSIAN] + self.l2, _MIN_HESSIAN)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return -sums[_GRADIENT] * self._step(sums)


def _get_histogram_nodes(tree: np.ndarray, level: int) -> list[int]:
    """Return the root at level 0, otherwise the smaller child of each previous-level split."""
    if level == 0:
        return [ROOT]
    parents = (node for node in range(2 ** (level - 1), 2**level) if tree["gain"][node])
    return [
        2 * node + int(tree["rows"][2 * node + 1] < tree["rows"][2 * node])
        for node in parents
    ]
