from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from lanecast.llm import search as searching
from lanecast.llm.search import _search_tile, top_k_inner_products
from tests.comparing import sorted_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr("*", "'x' AS score", "'x' AS block", "'x' AS vector")


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    quantised = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for query_id, query in dict(
        sorted(row for row in quantised if row[0] % 100 == 0)
    ).items():
        scores = [
            (
                max(
                    -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                ),
                -vec_id,
            )
            for vec_id, vector in quantised
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores, reverse=True)[:k], 1)
        neighbours += [
            (query_id, rank, -negated_id, score) for rank, (score, negated_id) in top_k
        ]
    return sorted(neighbours)


def search(spark, rows, k=10, **options) -> list[tuple]:
    df = vectors(spark, rows)
    return sorted_rows(
        top_k_inner_products(df.filter("vec_id % 100 = 0"), df, k, **options)
    )


SMALL_BLOCK_OPTIONS = {
    "tile_values": 700,
    "block_dimensions": 3,
    "broadcast_values": 100,
}


@pytest.mark.parametrize(
    ("options", "sample_growth"), [({}, 32), (SMALL_BLOCK_OPTIONS, 5)]
)
def test_pruning_tiling_blocking_and_thresholds_preserve_top_k(
    spark, monkeypatch, options, sample_growth
):
    monkeypatch.setattr(searching, "_SAMPLE_GROWTH", sample_growth)
    monkeypatch.setattr(searching, "_VALUES_PER_TASK", 1_000)
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(900, 20)) * rng.lognormal(size=(900, 1)) / np.arange(1, 21)
    )
    matrix[1::3] = matrix[100]
    rows = list(enumerate(matrix.tolist()))
    assert search(spark, rows, **options) == brute_force(rows, 10)


@pytest.mark.parametrize("decay", [0, 1])
def test_large_tile_with_ties_matches_full_sort(decay):
    rng = np.random.default_rng(decay)
    matrix = np.floor(3 * rng.normal(size=(12_000, 12)) / np.arange(1, 13) ** decay)
    matrix[::3] = matrix[0]
    ids = rng.permutation(len(matrix))
    tile = pa.table({"vec_id": ids, "vector": matrix.tolist()})
    expected = []
    for query_id, scores in zip(ids, matrix[:70] @ matrix.T):
        order = np.lexsort([ids, -scores])
        expected += [
            (query_id, ids[i], scores[i]) for i in order[ids[order] != query_id][:10]
        ]
    block = (
        tile.slice(0, 70)
        .sort_by("vec_id")
        .append_column("floor_score", [[-(2**63)] * 70])
    )
    block = block.append_column("floor_id", [[2**63 - 1] * 70])
    actual = _search_tile(block, tile, k=10, step=2)
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)

    # With the final score thresholds, a task given half the candidates emits only global top-k hits.
    block = searching._with_score_thresholds(block, actual.take(np.arange(9, 700, 10)))
    subset_ids = set(ids[:6_000])
    subset_hits = _search_tile(block, tile.slice(0, 6_000), k=10, step=2)
    assert sorted(zip(*subset_hits.to_pydict().values())) == sorted(
        h for h in expected if h[1] in subset_ids
    )


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    rows = [
        *[
            (0, [1.0, -0.3]),
            (0, [1.0, -0.3]),
            (-100, [0.0, 0.0]),
            (100, []),
            (200, None),
        ],
        *[
            (300, [math.nan, 1.0]),
            (1, [math.inf, 1.0]),
            (2, [None, 1.0]),
            (None, [9.0, 9.0]),
        ],
        *[(3, [0.5]), (4, [0.5, 0.0, 7.0]), (5, [-0.0001, 0.2]), (5, [-0.0001, 0.2])],
    ]
    assert search(spark, rows) == brute_force(rows, 10)
    assert search(spark, rows, k=2) == brute_force(rows, 2)


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    rows = [(0, [2.0**20, 2.0**-10]), (1, [2.0**20, 0.0]), (2, [2.0**20, 2.0**-10])]
    rows += [(3, [1e30, 0.0]), (4, [2e30, 0.0]), (5, [-1e30, 0.0]), (100, [-3e30, 0.0])]
    for k in (1, 4):
        assert search(spark, rows, k, block_dimensions=1) == brute_force(rows, k)


def test_returns_no_rows_without_candidates_or_queries(spark):
    assert (
        search(spark, [])
        == search(spark, [(1, [1.0])])
        == search(spark, [(0, [1.0])])
        == []
    )
