from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from lanecast.llm.components import connected_components
from lanecast.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.comparing import to_dict, sorted_rows, settings
from tests.llm.samples import (
    make_documents,
    sort_rows,
    lower_ascii,
    edge_case_rows,
    generate_text,
    words,
)


def to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def roots_by_all_pairs(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {fp: min(group) for fp, group in groups.items()}


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    roots = roots_by_all_pairs({fp for _, fp in doc_fingerprints}, 2)
    rows_with_id = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    group_ids = {roots[fp]: doc_id for doc_id, fp in rows_with_id}
    return sort_rows(
        (doc_id, fp, group_ids.get(roots[fp])) for doc_id, fp in doc_fingerprints
    )


def rows_with_near_duplicates() -> list[tuple]:
    original = generate_text(20, 900).split()
    variants = [
        (100 + n, " ".join([*original[: n * 9], "x", *original[n * 9 :]]))
        for n in range(60)
    ]
    return [
        *edge_case_rows(),
        *variants,
        (200, "ONE"),
        (201, "Tie of four words"),
        (None, "no id at all"),
    ]


def test_groups_match_brute_force(spark, without_broadcasts):
    rows = rows_with_near_duplicates()
    expected = brute_force(rows)
    assert (
        len({fp for _, fp, _ in expected}) > len({group for *_, group in expected}) + 5
    )
    assert sorted_rows(near_duplicate_groups(make_documents(spark, rows))) == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_group(spark, broadcast_limit):
    rows = rows_with_near_duplicates()
    docs = make_documents(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    # The two texts with doc_id 10 form separate groups, as do the two with a null doc_id.
    expected = [*{group for *_, group in brute_force(rows)}, 10, None]
    assert sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        [doc_id] for doc_id in expected
    )


@pytest.mark.parametrize(("distance", "segment_bits"), [(1, 4), (2, 2), (3, 16)])
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, distance, segment_bits
):
    rng, fingerprints = random.Random(distance), set()
    for fp in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))):
        for _ in range(8):
            fingerprints.add(to_signed_int64(fp))
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = connected_components(
        find_near_duplicate_edges(fingerprints_df, distance, segment_bits)
    )
    expected = roots_by_all_pairs(fingerprints, distance)
    assert to_dict(actual, "node", "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_merge_across_partitions(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    edges_df = spark.createDataFrame(edges, "one long, other long").repartition(8)
    assert to_dict(
        connected_components(edges_df, links_per_task=5), "node", "root"
    ) == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 130), 1000], 100),
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
