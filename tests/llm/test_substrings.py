from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from lanecast.llm import substrings
from lanecast.llm.substrings import remove_repeated_passages
from tests.llm.samples import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            passage = tuple(tokens[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_tokens = [token for i, token in enumerate(tokens) if i not in removed]
        results[doc_id, text] = (doc_id, len(tokens), len(removed), remaining_tokens)
    return sort_rows(results[row[:2]] for row in rows)


def run_deduplication(spark, rows, **options) -> list[tuple]:
    results = remove_repeated_passages(make_documents(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in results
    )


def boilerplate_rows() -> list[tuple]:
    boilerplate = generate_text(0, 25)
    return [
        (n, f"{generate_text(n, 20)} {boilerplate} {generate_text(-n - 5000, 20)}")
        for n in range(1, 400)
    ]


def test_edge_cases_match_brute_force(spark):
    assert run_deduplication(spark, edge_case_rows()) == brute_force(
        edge_case_rows(), 20
    )


@pytest.mark.parametrize(("window", "minimiser"), [(1, 1), (7, 2), (11, 4)])
def test_small_vocabulary_texts_match_brute_force(spark, window, minimiser):
    rng = random.Random(window)
    rows = [
        (n * 7 % 61, " ".join(rng.choices("aab", k=rng.randrange(60))))
        for n in range(61)
    ]
    actual = run_deduplication(
        spark, rows, window=window, minimiser=minimiser, bucket_bytes=1000
    )
    assert actual == brute_force(rows, window)


def test_boilerplate_in_every_document_matches_brute_force(spark, without_broadcasts):
    rows = boilerplate_rows()
    assert run_deduplication(spark, rows, bucket_bytes=40_000) == brute_force(rows, 20)


def test_removes_duplicates_across_slices(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SLICE_BYTES", 100)
    rows = [(-n % 250, generate_text(1, 21)) for n in range(300)]
    assert run_deduplication(spark, rows, bucket_bytes=4000) == brute_force(rows, 20)


@pytest.mark.parametrize("texts_per_slice", [5, 2_000])
def test_bucket_size_is_bounded_under_skew_regardless_of_slice_size(
    spark, monkeypatch, texts_per_slice
):
    footer = generate_text(0, 14)
    bucket_bytes = 20_000
    rows = [
        (n, f"{generate_text(n, 12)} {footer} {generate_text(-n - 5000, 12)}")
        for n in range(1, 1_501)
    ]
    monkeypatch.setattr(substrings, "_SLICE_BYTES", texts_per_slice * len(rows[0][1]))
    texts_df = make_documents(spark, rows).selectExpr(
        "doc_id", "doc_id AS order", "0L AS text_key", "text"
    )
    plan = substrings._plan_buckets(
        texts_df, substrings._PartitionPlan(20, 4), bucket_bytes
    )

    def get_max_bucket_size(partition_plan) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(plan.dictionary)
        bucket_sizes = Counter()
        for packets in partition_plan.packets(texts_df.toArrow().to_batches()):
            for packet in packets.to_pylist():
                payload = zstandard.ZstdDecompressor(zstd_dict).decompress(
                    packet["words"]
                )
                bucket_sizes[packet["bucket"]] += len(payload)
        return max(bucket_sizes.values())

    assert (
        get_max_bucket_size(plan)
        < 2 * bucket_bytes
        < get_max_bucket_size(replace(plan, spare_buckets=0)) / 3
    )


def test_compression_dictionary_shrinks_small_packets_losslessly():
    texts = [generate_text(n % 199, 300) for n in range(200)]
    batch = pa.record_batch(
        {"order": range(200), "text_key": range(200), "text": texts}
    )
    base_plan = substrings._PartitionPlan(20, 4, buckets=10**6)
    [dictionary_batch] = base_plan.dictionaries([batch])
    sizes = []
    for plan in (
        base_plan,
        replace(base_plan, dictionary=dictionary_batch["dictionary"][0].as_py()),
    ):
        [packets] = plan.packets([batch])
        sizes.append(packets["words"].nbytes)
        spans = np.hstack(
            list(substrings._find_duplicate_spans([packets], plan, 2**24))
        )
        assert substrings._merge_spans(spans).T.tolist() == [[199, 199, 0, 300]]
    assert sizes[1] < 0.9 * sizes[0]


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "_mix", lambda left, right: (left + right) % np.uint64(2)
    )
    rows = edge_case_rows()[:10]
    assert run_deduplication(spark, rows) == brute_force(rows, 20)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b\tc\n"), (2, "x\n\na b c y\nz")]
    actual = (
        remove_repeated_passages(make_documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in actual] == [
        (" a b\tc\n", []),
        ("x\n\ny\nz", [(1, 4)]),
    ]


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert run_deduplication(spark, []) == []
    assert run_deduplication(spark, [(1, None), (2, "a")]) == [
        (1, 0, 0, []),
        (2, 1, 0, ["a"]),
    ]
