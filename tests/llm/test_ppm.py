from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from lanecast.llm import ppm
from lanecast.llm.ppm import END_OF_TEXT, score_documents, train_language_model
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import (
    make_documents,
    sort_rows,
    lower_ascii,
    edge_case_rows,
    generate_text,
    words,
)


def tokens(text: str | None) -> list[str]:
    return [*words(lower_ascii(text)), ""]


def context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = (
        bytes([END_OF_TEXT] * order)
        + " ".join(tokens(text)).encode()
        + bytes([END_OF_TEXT])
    )
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def probability(trie: dict, context: bytes, byte: int) -> float:
    """Return the PPM probability (escape method C with exclusion), backing off one order at a time."""
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = trie.get(context[start:])
        if counts:
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
    return escape_prob / (256 - len(excluded))


def brute_force(train_rows: list[tuple], rows: list[tuple], order: int) -> list[tuple]:
    trie, vocabulary = defaultdict(Counter), Counter()
    for _, text, *_ in train_rows:
        vocabulary.update(tokens(text))
        for (context, byte), count in Counter(context_byte_pairs(text, order)).items():
            for start in range(order + 1):
                trie[context[start:]][byte] += count
    smoothed_total = vocabulary.total() + len(vocabulary) + 1
    scored_rows = []
    for doc_id, text, *_ in rows:
        token_counts = [vocabulary[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        ngrams = Counter(context_byte_pairs(text, order))
        score = sum(
            n * math.log10(probability(trie, *ngram)) for ngram, n in ngrams.items()
        )
        scored_rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score, score)
        )
    return sort_rows(scored_rows)


def assert_scores_match_reference(spark, train_rows, rows, order, **options) -> None:
    model = train_language_model(make_documents(spark, train_rows), order)
    scored_df = score_documents(make_documents(spark, rows), model, **options)
    actual = sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = brute_force(train_rows, rows, order)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("order", [0, 4])
def test_edge_case_scores_match_brute_force(spark, order):
    train_rows = [row for row in edge_case_rows() if row[0] not in (2, 6, 7)]
    assert_scores_match_reference(spark, train_rows, edge_case_rows(), order)


def test_small_blocks_and_count_buffers_do_not_change_scores(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(ppm, "_TALLY_ROWS", 10)
    rows = [(n, generate_text(n, n % 40)) for n in range(150)] + [
        (None, "the same row")
    ] * 100
    assert_scores_match_reference(spark, rows[:100], rows, 6, block_bytes=2000)


def test_escapes_and_exclusion_match_textbook_example(spark):
    model = train_language_model(make_documents(spark, [(1, "abracadabra")]), order=2)
    ra_ngrams = [(int.from_bytes(b"\x01ar" + bytes([byte])),) for byte in range(256)]
    log_probs_df = ppm._log_probabilities(
        spark.createDataFrame(ra_ngrams, "gram long"), model
    )
    probs = {
        chr(ngram % 256): 10**log_p
        for ngram, log_p in to_dict(log_probs_df, "gram", "log_p").items()
    }
    # In training, "ra" is followed by "c" and the trailing space; "a" also by "b" (twice) and "d".
    assert probs["c"] == pytest.approx(1 / 4)
    assert probs["d"] == pytest.approx(2 / 4 * 1 / (3 + 4))
    assert sum(probs.values()) == pytest.approx(1)


def test_handles_empty_training_or_scoring_input(spark):
    assert_scores_match_reference(spark, [], [(1, "Some text"), (2, None)], 2)
    assert_scores_match_reference(spark, [(1, "Some text")], [], 2)
