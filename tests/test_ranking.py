"""Check ranking, running totals and quantiles against brute force across many partitions."""

from __future__ import annotations

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from lanecast.operators import ranking
from lanecast.operators.quantiles import exact_medians, exact_quantiles
from tests.comparing import to_dict, sorted_rows, settings
from tests.made_up import table


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {**no_coalesce, "spark.sql.shuffle.partitions": "13"}):
        yield


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    """Return skewed rows: about half share one group key, and about half share one score."""
    rng = random.Random(3)
    return [
        (
            n,
            rng.choice(["hot", rng.choice("abcz")]),
            rng.choice([5.0, rng.random() * 10]),
        )
        for n in range(2_000)
    ]


@pytest.fixture
def scored(spark, scores):
    return table(spark, "id long, team string, score double", scores).repartition(5)


def test_positions_follow_sort_order_across_partitions(scored, scores):
    expected = sorted(scores, key=lambda row: (-row[2], row[0]))
    positions = to_dict(
        ranking.with_position(scored, ["-score", "id"]), "id", "position"
    )
    assert [positions[row[0]] for row in expected] == list(range(1, len(scores) + 1))


def test_positions_restart_in_each_group(scored, scores):
    sorted_scores = sorted(scores, key=lambda row: (row[1], -row[2], row[0]))
    expected = {
        row[0]: position
        for _, team in groupby(sorted_scores, key=lambda row: row[1])
        for position, row in enumerate(team, start=1)
    }
    ranked_df = ranking.with_position_within(scored, "team", ["-score", "id"])
    assert to_dict(ranked_df, "id", "position") == expected


def test_running_totals_accumulate_across_partitions(scored, scores):
    expected = {}
    for _, team in groupby(
        sorted(scores, key=lambda row: (row[1], -row[0])), lambda row: row[1]
    ):
        ids = [row[0] for row in team]
        expected |= dict(zip(ids, accumulate(ids)))
    totals_df = ranking.with_running_totals(scored, "team", ["-id"], {"total": "id"})
    assert to_dict(totals_df, "id", "total") == expected


def test_top_n_returns_no_extra_rows_for_ties(scored, scores):
    tied_df = scored.filter("score = 5")
    first_ids = sorted(row[0] for row in scores if row[2] == 5)[:3]
    top_df = ranking.top_n(tied_df, ["-score", "id"], 3)
    assert sorted_rows(top_df, "id", "position") == list(zip(first_ids, [1, 2, 3]))


@pytest.mark.parametrize(
    "ordering", [["-score", "name"], ["name", "-score"], ["-name", "score"]]
)
def test_top_n_matches_order_by_for_nulls_and_nan(spark, ordering):
    values = [
        (s, n) for s in (0.5, None, math.nan, -math.inf) for n in ("é", None, "Z")
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(values)]
    df = table(spark, "id int, score double, name string", rows)
    expected = [row.id for row in df.orderBy(*ranking.sort_keys(ordering)).take(11)]
    assert (
        list(to_dict(ranking.top_n(df, ordering, 11), "position", "id").values())
        == expected
    )


def test_strings_are_ordered_by_code_point(spark):
    names = ["Z", "a", "a ", "é", "～", "\U0001f4e6"]
    df = table(spark, "name string", [(name,) for name in reversed(names)])
    assert [
        *to_dict(ranking.with_position(df, ["name"]), "position", "name").values()
    ] == names


def test_ranking_empty_input_returns_no_rows(scored):
    assert ranking.with_position_within(scored.limit(0), "team", ["id"]).collect() == []


@pytest.mark.parametrize("fraction", [0.0, 0.0004, 0.5, 0.78, 0.96, 1.0])
def test_quantiles_are_exact_with_multiple_sketch_passes(spark, fraction):
    rng = np.random.default_rng(5)
    size = 20_000
    columns = {
        "spread": rng.lognormal(0, 5, size),
        "hot_tie": np.where(rng.random(size) < 0.5, 0.0, rng.normal(size=size)),
        "two_values": np.repeat([1.0, 3.0], size // 2),
        "ascending": np.arange(size, dtype=float),
        "few": np.where(np.arange(size) < 30, rng.normal(size=size), np.nan),
    }
    rows = [
        tuple(None if math.isnan(x) else x for x in row)
        for row in zip(*columns.values())
    ]
    df = table(spark, ", ".join(f"{name} double" for name in columns), rows)

    exprs = {name: col(name) for name in columns}
    actual = exact_quantiles(df, exprs, fraction, exact_values=10)

    expected = {
        name: np.nanquantile(column, fraction) for name, column in columns.items()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_median_averages_middle_values_and_is_none_for_all_nulls(spark):
    df = table(
        spark, "known int, unknown double", [(n, None) for n in (1, 2, None, 7, 100)]
    )
    medians = exact_medians(df, {name: col(name) for name in df.columns})
    assert medians == {"known": 4.5, "unknown": None}
