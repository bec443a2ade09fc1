"""A model's trees for use inside tasks, where a branching tests a whole batch of rows at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lanecast.models.histograms import branchless_where
from lanecast.models.nodes import Node

# Task functions travel with the job, so executors need this package neither installed nor shipped.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On a single Arrow batch, calling NumPy takes as long as its work.
_BATCHES_PER_CHUNK = 4

# The number of a leaf, or a feature, a threshold and both subtrees.
Subtree = int | tuple


@dataclass(frozen=True)
class Forest:
    """Each tree's branchings, and the values of its leaves in preorder."""

    trees: Sequence[Subtree]
    leaf_values: Sequence[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Sequence[Node]]) -> Forest:
        values = [
            np.array([node.value for node in nodes if node.is_leaf]) for nodes in trees
        ]
        return cls(
            [_build_subtree(nodes, 0, iter(range(len(nodes)))) for nodes in trees],
            values,
        )

    def leaves(self, values: pa.ListArray) -> Iterator[np.ndarray]:
        """For each tree, the leaves that rows with these `feature_values` reach."""
        columns = values.flatten().to_numpy().reshape(len(values), -1).T.copy()
        for tree, own in zip(self.trees, self.leaf_values):
            number = np.min_scalar_type(len(own)).type
            yield np.broadcast_to(_find_leaves(tree, columns, number), len(values))

    def steps(self, values: pa.ListArray) -> Iterator[np.ndarray]:
        """For each tree, what it adds to the margins of those rows."""
        return map(np.take, self.leaf_values, self.leaves(values))

    def margin(self, values: Column) -> Column:
        """The sum of the leaves that a row with these `feature_values` reaches."""
        return self.totals(values, [own[:, None] for own in self.leaf_values])[0]

    def totals(self, values: Column, amounts: Sequence[np.ndarray]) -> Column:
        """Likewise an array of sums, given for each tree a row of `amounts` per leaf."""
        width = amounts[0].shape[1]

        def add_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while held := list(islice(batches, _BATCHES_PER_CHUNK)):
                rows = pa.concat_arrays(held)
                sums = np.zeros((len(rows), width))
                for own, leaves in zip(amounts, self.leaves(rows)):
                    sums += own.take(leaves, axis=0)
                starts = np.arange(0, sums.size + 1, width, dtype=np.int32)
                yield pa.ListArray.from_arrays(starts, sums.ravel())

        return arrow_udf(add_up, "array<double>")(values)

    def shuffled_margins(
        self, own: np.ndarray, donated: np.ndarray, features: Sequence[int]
    ) -> np.ndarray:
        """The rows' margins, and below them those with each of `features` donated, in each repeat.

        `own` is by feature and row, and `donated` by feature, repeat and row. A shuffle repeats
        only the branchings on its feature and those above them. The trees are added in the same
        order as by `margin`, so rows that reach the same leaves tie exactly.
        """
        margins = np.zeros(own.shape[1])
        shuffled = np.zeros((len(features), *donated.shape[1:]))
        for tree, values in zip(self.trees, self.leaf_values):
            number = np.min_scalar_type(len(values)).type
            leaves, moved = _find_permuted_leaves(tree, own, donated, number)
            step = values.take(leaves)
            margins += step
            for sums, feature in zip(shuffled, features):
                sums += values.take(moved[feature]) if feature in moved else step
        return np.vstack([margins, *shuffled])


def _build_subtree(nodes: Sequence[Node], at: int, numbers: Iterator[int]) -> Subtree:
    node = nodes[at]
    if node.is_leaf:
        return next(numbers)
    # Features have single precision, so a threshold that is rounded down to it parts them alike.
    threshold = np.float32(node.threshold)
    if float(threshold) > node.threshold:
        threshold = np.nextafter(threshold, np.float32(-np.inf))
    subtrees = [
        _build_subtree(nodes, child, numbers) for child in (node.left, node.right)
    ]
    return node.feature, float(threshold), *subtrees


def _find_leaves(tree: Subtree, columns: np.ndarray, number: type) -> np.ndarray:
    if isinstance(tree, int):
        return number(tree)
    feature, threshold, left, right = tree
    goes_right = columns[feature] > threshold
    return branchless_where(
        goes_right,
        _find_leaves(right, columns, number),
        _find_leaves(left, columns, number),
    )


def _find_permuted_leaves(
    tree: Subtree, own: np.ndarray, donated: np.ndarray, number: type
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The rows' leaves, and for each feature that the subtree tests, those with it donated."""
    if isinstance(tree, int):
        return number(tree), {}
    feature, threshold, *subtrees = tree
    (left, moved_left), (right, moved_right) = (
        _find_permuted_leaves(subtree, own, donated, number) for subtree in subtrees
    )
    goes_right = own[feature] > threshold
    moved = {
        shuffled: branchless_where(
            donated[feature] > threshold if shuffled == feature else goes_right,
            moved_right.get(shuffled, right),
            moved_left.get(shuffled, left),
        )
        for shuffled in {feature, *moved_left, *moved_right}
    }
    return branchless_where(goes_right, right, left), moved
