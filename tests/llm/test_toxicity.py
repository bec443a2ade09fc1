"""Toxicity classifier tests. All insults, misspellings and surrounding texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lanecast.llm.subwords import SubwordHasher
from lanecast.llm.toxicity import (
    ToxicityTrainingConfig,
    _init_parameters,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    words,
)

INSULTS = ("blockhead", "dunderwit", "grumbletoad")
MISSPELT = ("BLOCKHED", "dunderw1t", "grumbbletoads")


def text(seed: int, insults: tuple[str, ...] = ()) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, 30).split()
    for _ in range(3 if insults else 0):
        tokens.insert(rng.randrange(30), rng.choice(insults))
    return " ".join(tokens)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "label", lit("x")
    )


ROWS = [(100 + n, text(n, INSULTS if n % 8 == 0 else ())) for n in range(800)]
LABELS = [(100 + n, int(n % 8 == 0)) for n in range(800)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (3, 0),
        (4, 0),
        (8, 0),
        (8, 0),
        (11, 0),
        (None, 1),
        (1, None),
        (100, 0),
        (-5, 1),
    ]
    docs = make_documents(spark, [*edge_case_rows(), *ROWS])
    return train_toxicity(docs, make_labels(spark, [*edge_case_labels, *LABELS]))


def test_subword_bag_contains_words_and_character_ngrams():
    for sentence in ("a", "naïve naïve 🙂x", "banana bandana"):
        padded_words = [f"<{word}>" for word in sentence.split()]
        ngrams = [
            w[i : i + n]
            for w in padded_words
            for n in range(3, 7)
            for i in range(len(w) - n + 1)
        ]
        expected_counts = Counter([*ngrams, *((word,) for word in padded_words)])
        _, (_, weights) = (
            SubwordHasher()
            .of(pa.array(["other words", f"{sentence.upper()}!"]))
            .shares()
        )
        assert sorted(weights * expected_counts.total()) == pytest.approx(
            sorted(expected_counts.values())
        )


def test_classifies_held_out_texts_and_unseen_misspellings(spark, model):
    insult_sets = [(), INSULTS, MISSPELT]
    rows = [
        (n, text(-n - 1000, insult_sets[n % 3]), "toxic", "toxic") for n in range(300)
    ]
    scores = to_dict(
        score_toxicity(make_documents(spark, rows), model), "doc_id", "score"
    )
    clean, known, misspelt = (
        [scores[n] for n in range(offset, 300, 3)] for offset in range(3)
    )
    assert max(clean) < 0.5 < min(known)
    assert min(misspelt) > max(clean) and mean(score >= 0.5 for score in misspelt) > 0.8


def test_score_matches_softmax_over_mean_document_embedding(spark, model):
    rows = [
        *edge_case_rows(),
        (20, f"{generate_text(1, 30_000)} {'blockhead ' * 6_000}"),
    ]
    expected = []
    for doc_id, doc_text, *_ in rows:
        [(buckets, weights)] = model.subwords.of(pa.array([doc_text or ""])).shares()
        exp_logits = np.exp(
            (weights @ model.vectors[buckets] @ model.output + model.bias).astype(float)
        )
        expected.append((doc_id, exp_logits[1] / exp_logits.sum()))
    actual = sorted_rows(
        score_toxicity(make_documents(spark, rows), model).select("doc_id", "score")
    )
    assert actual == [
        (n, pytest.approx(score, rel=1e-3)) for n, score in sort_rows(expected)
    ]
    assert [doc_id for doc_id, score in actual if score >= 0.5] == [20]
    assert not np.array_equal(
        model.output, _init_parameters(ToxicityTrainingConfig())[1]
    )


def test_passage_score_is_max_over_sliding_windows(spark, model):
    # Scale down the embeddings; otherwise several windows would round to probability 1 and tie.
    model = replace(model, vectors=model.vectors / 100)
    texts = [
        None,
        "",
        "blockhead",
        "la " * 9,
        "la blockhead " * 7,
        text(1, INSULTS),
        text(2),
    ]
    windows = [
        (100 * n + start, " ".join(tokens[start : start + 4]))
        for n, tokens in enumerate(map(words, texts))
        for start in range(max(len(tokens) - 3, 1))
    ]
    window_scores = to_dict(
        score_toxicity(make_documents(spark, windows), model), "doc_id", "score"
    )
    actual = score_toxicity(
        make_documents(spark, enumerate(texts)), model, passage_words=4
    )
    best_ids = [
        max((i for i, _ in windows if i // 100 == n), key=window_scores.get)
        for n in range(len(texts))
    ]
    assert sorted_rows(actual.drop("score")) == [
        (*divmod(i, 100), window_scores[i]) for i in best_ids
    ]
    with pytest.raises(ValueError, match="at least one word"):
        score_toxicity(make_documents(spark, windows), model, passage_words=0)


def test_detects_toxic_passage_in_long_clean_text(spark, model):
    prefix = generate_text(1, 20_000)
    suffix = generate_text(2, 20_000)
    rows = [(1, f"{prefix} {text(-1, INSULTS)} {suffix}"), (2, f"{prefix} {suffix}")]
    toxic, clean = sorted(
        score_toxicity(make_documents(spark, rows), model, passage_words=33).collect()
    )
    assert max(toxic.score, clean.passage_score) < 0.5 < toxic.passage_score
    assert abs(toxic.passage_start - 20_000) < 33


def test_detects_insults_in_language_with_only_clean_labels(spark):
    def make_foreign_text(seed: int) -> str:
        return generate_text(seed, 30, "bra dho fle gui hax jum qwe wyc")

    rows = [*ROWS, *((1_000 + n, make_foreign_text(n)) for n in range(400))]
    labels = [*LABELS, *((1_000 + n, 0) for n in range(400))]
    trained_model = train_toxicity(
        make_documents(spark, rows), make_labels(spark, labels)
    )
    held_out_rows = [
        (n, " ".join([make_foreign_text(5_000 + n), *INSULTS * (n % 2)]))
        for n in range(40)
    ]
    scores = to_dict(
        score_toxicity(make_documents(spark, held_out_rows), trained_model),
        "doc_id",
        "score",
    )
    assert [scores[n] >= 0.5 for n in range(40)] == [False, True] * 20


def test_very_long_texts_do_not_displace_other_training_samples(spark):
    config = ToxicityTrainingConfig(sample_bytes=20_000)
    long_rows = [
        (1_000 + n, generate_text(n, 4_000).replace("ö", "o")[:19_900])
        for n in range(300)
    ]
    labels = make_labels(
        spark, [*LABELS, *((doc_id, doc_id % 2) for doc_id, _ in long_rows)]
    )
    mixed_model = train_toxicity(
        make_documents(spark, [*ROWS, *long_rows]), labels, config
    )
    baseline_model = train_toxicity(make_documents(spark, ROWS), labels, config)
    assert mixed_model.vectors.any() and np.array_equal(
        mixed_model.vectors, baseline_model.vectors
    )


def test_training_sample_is_bounded_and_invariant_to_order_and_duplicates(spark, model):
    config = ToxicityTrainingConfig(sample_texts=30, sample_bytes=5_000)
    baseline = train_toxicity(
        make_documents(spark, ROWS, 1), make_labels(spark, LABELS), config
    )
    retrained = train_toxicity(
        make_documents(spark, ROWS[::-1] * 2, 5), make_labels(spark, LABELS), config
    )
    assert np.array_equal(baseline.vectors, retrained.vectors) and np.array_equal(
        baseline.bias, retrained.bias
    )
    assert 0 < np.count_nonzero(baseline.vectors) < np.count_nonzero(model.vectors) / 2


def test_handles_empty_inputs_and_single_class_labels(spark):
    docs = make_documents(spark, [(1, "some text")])
    empty_docs = make_documents(spark, [])
    untrained_model = train_toxicity(empty_docs, make_labels(spark, []))
    assert sorted_rows(score_toxicity(docs, untrained_model)) == [(1, 0.5, 0, 0.5)]
    assert score_toxicity(empty_docs, untrained_model).count() == 0
    clean_only_model = train_toxicity(docs, make_labels(spark, [(1, 0)]))
    assert score_toxicity(docs, clean_only_model).first().score < 0.5
