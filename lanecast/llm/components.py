"""Connected components of a graph that may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, greatest, least, when

from lanecast.llm.corpus import join_lookup
from lanecast.workspace import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root node to its `root`, the smallest node in its connected component.

    `edges` has two columns of non-null longs. Each iteration contracts edges within partitions,
    `links_per_task` at a time, then hooks every node to its smallest neighbour across partitions.
    Neither step adds edges, and a component never has to be collected into one task.
    """
    edges = stage(edges.toDF("node", "root"), "links")
    contract = partial(_contract_partition, links_per_task)
    while True:
        num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
        stars = (
            edges.select("node", "root")
            .coalesce(num_tasks)
            .mapInArrow(contract, EDGE_SCHEMA)
        )
        edges = stage(_hook_to_min_neighbours(stage(stars, "stars")), "links")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with an edge from every other node to its smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(col.to_numpy() for col in pa.Table.from_batches(buffer).columns)
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_edges := num_edges + len(batch)) >= limit:
            yield contract_batches(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield contract_batches(buffer)


def _hook_to_min_neighbours(edges: DataFrame) -> DataFrame:
    """Move each edge's endpoints to their smallest neighbours. Disjoint stars are unchanged."""
    parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")), "parents")
    # A node has at most one edge per contraction, but `root` can be skewed by a large component.
    joined = join_lookup(
        edges.join(parents, "node"),
        parents.toDF("root", "above"),
        ["root"],
        F.hash("node"),
        "left",
    )
    is_parent_edge = F.col("root") == F.col("parent")
    src = when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    dst = coalesce("above", "root")
    return (
        joined.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .agg(bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("moved"))
    )
