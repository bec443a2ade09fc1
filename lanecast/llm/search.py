"""Exact top-k inner product search using columnar branch and bound.

Candidates are not shuffled. Each task scores them against a broadcast block of queries, in tiles
stored in dimension-major order. Scores are accumulated a few dimensions at a time. By
Cauchy-Schwarz, the remaining dimensions add at most the product of the two vectors' residual norms,
so a candidate that cannot reach the current k-th best score is pruned before they are read.

Only hits are shuffled. Each task would emit k hits per query, so when there are many tasks,
progressively larger samples of the candidates are searched first. Each sample provides a score
threshold that prunes most candidates in the next sample and, finally, in the full search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from lanecast.llm.batches import sizes_to_offsets, concat_ranges
from lanecast.operators.ranking import with_position
from lanecast.operators.reshaping import union_by_name
from lanecast.workspace import stage

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_LARGEST_EXACT_DOUBLE = 2.0**53
_INT64_INFO = np.iinfo(np.int64)
# Bounds are widened by this fraction of the maximum possible score to allow for rounding error.
_BOUND_SLACK = 1e-12

# Sized so that the pairwise scores stay in the CPU cache between blocks of dimensions.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 16, 4096
# Scoring one pair by index costs about as much as scoring 16 in a dense matrix product.
_COMPACTION_THRESHOLD = 1 / 16
# Each search pass emits at most roughly this many times k hits per query.
_SAMPLE_GROWTH = 32
_VALUES_PER_TASK = 2**25


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    tile_values: int = 2**21,
    block_dimensions: int = 8,
    broadcast_values: int = 2**23,
) -> DataFrame:
    """Return each query's top `k` candidates as query_id, rank (1-based), vec_id and score.

    Both tables have `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(`scale` * x), so scores are exact, and ties go to the smaller id. A candidate
    with the query's own id is skipped. A tile holds about `tile_values` components from each side.
    The candidates are scanned once per block of at most `broadcast_values` query components.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter and empty
    vectors are zero-padded. Duplicate candidate rows each produce a hit, while queries are
    deduplicated by id, keeping the greatest vector. Scores that overflow 64 bits are clamped to the
    long range. If either table is empty, the result is empty.
    """
    query_df = (
        _scale_embeddings(queries, scale)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    query_df, candidate_df = with_position(query_df, ["vec_id"]), _scale_embeddings(
        candidates, scale
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(count("*"), greatest(F.max(size(column)), lit(1))).first()
        for df, column in ((query_df, "vector"), (candidates, "embedding"))
    )
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_candidates * candidate_dim / _VALUES_PER_TASK, n_cores)
    n_levels = math.ceil(math.log(max(n_candidates / k, 1), _SAMPLE_GROWTH)) - 1
    strides = [
        _SAMPLE_GROWTH**level
        for level in range(n_levels, 0, -1)
        if n_tasks > _SAMPLE_GROWTH
    ]
    search = _TopKSearch(
        k, block_dimensions, max(tile_values // max(candidate_dim, query_dim), 1)
    )

    results = []
    block_rows = max(broadcast_values // query_dim, 1)
    for start in range(0, max(n_queries, 1), block_rows):
        block = _build_query_block(
            query_df.filter(col("position").between(start + 1, start + block_rows))
        )
        for stride in strides:
            sample = candidate_df.filter(pmod(xxhash64("vec_id"), stride) == 0)
            block = _with_score_thresholds(
                block,
                _search_query_block(search, block, sample)
                .filter(f"rank = {k}")
                .toArrow(),
            )
        results.append(_search_query_block(search, block, candidate_df))
    return union_by_name(results)


def _scale_embeddings(rows: DataFrame, scale: float) -> DataFrame:
    """Return the valid rows, scaled. Flooring is left to NumPy, as Spark's is capped at 64 bits."""
    vector = transform("embedding", lambda x: x.cast("double") * scale)
    scaled = rows.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return scaled.filter(col("vec_id").isNotNull() & is_finite)


def _build_query_block(queries: DataFrame) -> pa.Table:
    """Collect queries sorted by id, in the smallest dtype that fits, with no score threshold."""
    block = queries.select("vec_id", "vector").toArrow().sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    values = np.floor(vectors.flatten().to_numpy())
    max_abs = np.abs(values).max(initial=0)
    dtype = next(
        (t for t in (np.int8, np.int16, np.int32) if max_abs <= np.iinfo(t).max), float
    )
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    return pa.table(
        {
            "vec_id": block["vec_id"],
            "vector": pa.LargeListArray.from_arrays(offsets, values.astype(dtype)),
            "floor_score": np.full(len(block), _INT64_INFO.min),
            "floor_id": np.full(len(block), _INT64_INFO.max),
        }
    )


def _with_score_thresholds(block: pa.Table, kth_hits: pa.Table) -> pa.Table:
    """Set each query's threshold to its current k-th best hit, so lower hits can be pruned."""
    query_idx = np.searchsorted(
        block["vec_id"].to_numpy(), kth_hits["query_id"].to_numpy()
    )
    for target_col, source_col in (("floor_score", "score"), ("floor_id", "vec_id")):
        thresholds = block[target_col].to_numpy().copy()
        thresholds[query_idx] = kth_hits[source_col].to_numpy()
        block = block.drop_columns(target_col).append_column(
            target_col, pa.array(thresholds)
        )
    return block


def _search_query_block(
    search: _TopKSearch, block: pa.Table, candidates: DataFrame
) -> DataFrame:
    """Broadcast a block of queries, then stage and return its ranked top-k hits."""
    broadcast_block = candidates.sparkSession.sparkContext.broadcast(block)
    schema = "query_id long, vec_id long, score long"
    hits = candidates.mapInArrow(
        lambda batches: search.scan(broadcast_block.value, batches), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    staged = stage(ranked.filter(col("rank") <= search.k), "hits")
    broadcast_block.destroy()
    return staged


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    block_dimensions: int
    tile_rows: int

    def scan(
        self, block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's top-k hits per query, tightening the thresholds after each tile."""
        top_k = _HITS_SCHEMA.empty_table()
        for tile in self._tiles(batches):
            query_tiles = (
                block.slice(i, self.tile_rows)
                for i in range(0, len(block), self.tile_rows)
            )
            hits = [
                _search_tile(queries, tile, self.k, self.block_dimensions)
                for queries in query_tiles
            ]
            sort_keys = [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
            top_k = pa.concat_tables([top_k, *hits]).sort_by(sort_keys)
            query_ids = top_k["query_id"].to_numpy()
            ranks = np.arange(len(top_k)) - np.searchsorted(query_ids, query_ids)
            block = _with_score_thresholds(block, top_k.filter(ranks == self.k - 1))
            top_k = top_k.filter(ranks < self.k)
        yield from top_k.to_batches()

    def _tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), self.tile_rows):
                chunk = batch.slice(start, self.tile_rows)
                if sum(map(len, buffer)) + len(chunk) > self.tile_rows:
                    yield pa.Table.from_batches(buffer)
                    buffer = []
                buffer.append(chunk)
        if buffer:
            yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class _BlockedVectors:
    """Column vectors split into blocks of dimensions, with the residual norm after each block."""

    blocks: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, step: int, use_bigint: bool) -> _BlockedVectors:
        starts = np.arange(0, len(columns), step)
        squared_norms = np.add.reduceat(np.square(columns), starts)
        suffix_sums = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        residual_norms = np.sqrt(np.vstack([suffix_sums, np.zeros(columns.shape[1])]))
        exact_values = np.frompyfunc(int, 1, 1)(columns) if use_bigint else columns
        return cls(np.split(exact_values, starts[1:]), residual_norms)

    def __getitem__(self, index: slice) -> _BlockedVectors:
        return _BlockedVectors(
            [block[:, index] for block in self.blocks], self.remaining[:, index]
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, step: int
) -> pa.Table:
    """Return each query's top `k` hits among those that rank at or above its threshold."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    query_meta = np.array(
        [queries[name].to_numpy() for name in ("vec_id", "floor_score", "floor_id")]
    )
    matrices = _to_dimension_major(queries["vector"], candidates["vector"])
    max_score = math.prod(np.linalg.norm(matrix, axis=0).max() for matrix in matrices)
    query_vecs, candidate_vecs = (
        _BlockedVectors.of(matrix, step, max_score >= _LARGEST_EXACT_DOUBLE)
        for matrix in matrices
    )
    batches = (
        slice(i, i + _QUERIES_AT_ONCE) for i in range(0, len(queries), _QUERIES_AT_ONCE)
    )
    slack = _BOUND_SLACK * max_score
    hits = [
        _top_k_hits(
            query_vecs[batch], query_meta[:, batch], candidate_vecs, ids, k, slack
        )
        for batch in batches
    ]
    return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)


def _top_k_hits(
    queries: _BlockedVectors,
    query_meta: np.ndarray,
    candidates: _BlockedVectors,
    ids: np.ndarray,
    k: int,
    slack: float,
) -> np.ndarray:
    """Return the query id, candidate id and score of each query's top `k` hits.

    `ids` must be sorted in ascending order. Candidates are processed in chunks that start small, so
    that later chunks have a threshold to prune against.
    """
    top_k = np.empty((3, 0), np.int64)
    query_ids, threshold_scores, threshold_ids = query_meta
    # The minimum int64 is the sentinel for no threshold, and also represents scores clamped to it.
    thresholds = np.where(
        threshold_scores > _INT64_INFO.min, threshold_scores - 0.5, -math.inf
    )
    start = 0
    while start < len(ids):
        end = start + min(max(start, 4 * k), _CANDIDATES_AT_ONCE)
        query_idx, candidate_idx, scores = _find_pairs_above_threshold(
            queries, candidates[start:end], thresholds - slack
        )
        clamped = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        hits = np.stack([query_idx, ids[start + candidate_idx], clamped])
        wins_tie = (clamped == threshold_scores[query_idx]) & (
            hits[1] <= threshold_ids[query_idx]
        )
        is_eligible = ((clamped > threshold_scores[query_idx]) | wins_tie) & (
            hits[1] != query_ids[query_idx]
        )
        top_k = np.hstack([top_k, hits[:, is_eligible]])
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        kth_query_idx, _, kth_scores = top_k[:, ranks == k - 1]
        # Scores are integers and later candidates lose ties, so they must score at least 1 higher.
        thresholds[kth_query_idx] = kth_scores + 0.5
        top_k, start = top_k[:, ranks < k], end
    return np.vstack([query_ids[top_k[0]], top_k[1:]])


def _find_pairs_above_threshold(
    queries: _BlockedVectors, candidates: _BlockedVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that exceeds `thresholds`.

    While many pairs are active, each block of dimensions is scored with one dense matrix product.
    The remaining pairs are then compacted into index arrays, which are pruned after each block.
    """
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    scores = 0
    for left, right, left_residual, right_residual in block_iter:
        scores += left.T @ right
        active = scores > thresholds[:, None] - np.outer(left_residual, right_residual)
        if np.count_nonzero(active) <= _COMPACTION_THRESHOLD * active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(active), active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for left, right, left_residual, right_residual in block_iter:
        scores += (left[:, query_idx] * right[:, candidate_idx]).sum(axis=0)
        active = (
            scores
            > thresholds[query_idx]
            - left_residual[query_idx] * right_residual[candidate_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores


def _to_dimension_major(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each input to a floored matrix with a row per dimension, largest magnitude first."""
    list_arrays = [column.combine_chunks() for column in vector_columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    n_dims = max(1, *(length.max() for length in lengths))
    matrices = []
    for vectors, length in zip(list_arrays, lengths):
        matrix = np.zeros((n_dims, len(vectors)))
        vector_idx = np.repeat(np.arange(len(vectors)), length)
        matrix[concat_ranges(np.zeros_like(length), length), vector_idx] = (
            vectors.flatten().to_numpy()
        )
        matrices.append(np.floor(matrix, out=matrix))
    magnitudes = np.prod([np.abs(matrix).mean(axis=1) for matrix in matrices], axis=0)
    return [matrix[np.argsort(-magnitudes, kind="stable")] for matrix in matrices]
