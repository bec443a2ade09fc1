from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lanecast.llm import mixing
from lanecast.llm.mixing import mix_sources, materialise_mix
from tests.comparing import sorted_rows
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, words


def reference_targets(rows: list[tuple], budget: float) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while weights:
        scale = (budget * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]
    return capped


def assert_near_targets(mixed: list, rows: list[tuple], budget: float) -> None:
    assert sort_rows((row.doc_id, row["size"]) for row in mixed) == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, *_ in rows
    )
    by_source = defaultdict(list)
    for row in mixed:
        by_source[row.source].append(row)
    for source, target in reference_targets(rows, budget).items():
        group = by_source[source]
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert {row.source_size for row in group} == {sum(row["size"] for row in group)}
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        assert all(
            0 <= row.copies <= 3 and row.taken == row.copies * row["size"]
            for row in group
        )


def test_edge_case_rows_meet_capped_and_redistributed_targets(spark):
    docs = make_documents(spark, edge_case_rows())
    mixed = mix_sources(docs, (1, 2, 3)).collect()
    assert_near_targets(mixed, edge_case_rows(), 1.0)
    assert [row.copies for row in mixed if row.doc_id in (3, 4, 5)] == [0, 0, 0]

    sampled_df = materialise_mix(docs.repartition(2), (1, 2, 3))
    assert sampled_df.dtypes == docs.dtypes
    assert sorted_rows(sampled_df, "doc_id") == sort_rows(
        [row.doc_id] for row in mixed for _ in range(row.copies)
    )


def test_refined_thresholds_meet_targets_with_nested_samples(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    rows = [
        (n, "w " * (n % 7 + 1), None, "hot" if n % 2 else f"s{n % 10}")
        for n in range(3000)
    ]
    mixed = mix_sources(
        make_documents(spark, rows), (1, 2, 3), budgets=(0.2, 1.0, 5.0)
    ).collect()
    copies = defaultdict(list)
    for budget in (0.2, 1.0, 5.0):
        budget_rows = [row for row in mixed if row.budget == budget]
        assert_near_targets(budget_rows, rows, budget)
        for row in budget_rows:
            copies[row.doc_id].append(row.copies)
    assert all(
        small <= medium <= large == 3 for small, medium, large in copies.values()
    )


def test_sample_matches_full_sort_by_sampling_hash(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    rows = [
        (n, "w " * (n % 11 + 1), None, f"s{n % 5}" if n % 3 else None)
        for n in range(2000)
    ]
    docs, expected = make_documents(spark, rows), {}
    hashes = dict(sorted_rows(docs.select("doc_id", mixing._sampling_hash(0))))
    for source, remaining in reference_targets(rows, 1.0).items():
        ranked = sorted(
            (hashes[n], n, len(words(text))) for n, text, _, s in rows if s == source
        )
        for _, doc_id, size in ranked * 3:
            expected[doc_id] = expected.get(doc_id, 0) + (2 * remaining > size)
            remaining -= size
    assert (
        dict(sorted_rows(mix_sources(docs, (1, 2, 3)), "doc_id", "copies")) == expected
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "a b", None, source) for n, source in enumerate(["x", "y", None] * 4)]
    mixed_df = mix_sources(make_documents(spark, rows), {"x": 1, None: 2})
    totals_df = mixed_df.groupBy("source").sum("taken")
    assert sorted_rows(totals_df) == [(None, 16), ("x", 8), ("y", 0)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), (1, 2, 3)).count() == 0
