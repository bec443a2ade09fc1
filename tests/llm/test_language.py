from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm.batches import sizes_to_offsets
from lanecast.llm.language import identify_languages, train_language_profiles
from lanecast.llm.suffix_automaton import Lanes, build_edges, count_phrases
from tests.comparing import to_dict, sorted_rows
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, generate_text

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"one": "ka lo mi nu", "two": "ak ol im un", "three": "жа бо ви гу"}


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


def assert_parsed_greedily(texts: list[bytes], sample: bytes) -> None:
    lanes = Lanes.of(
        b"".join(texts), sizes_to_offsets(np.array([len(text) for text in texts], int))
    )
    actual = count_phrases(build_edges(sample), lanes)
    assert actual.tolist() == [count_greedy_phrases(text, sample) for text in texts]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("abcé", max_size=30), max_size=4), st.text("abé", max_size=40))
def test_phrase_counts_match_greedy_parsing(texts, sample):
    assert_parsed_greedily([text.encode() for text in texts], sample.encode())


def test_phrases_span_lane_boundaries():
    rng = random.Random(4)
    sample = bytes(rng.choices(b"abc", k=3000)) + b"a" * 700
    texts = [bytes(rng.choices(b"abcd", k=size)) for size in (511, 512, 513, 5000)]
    assert_parsed_greedily([*texts, b"", b"a" * 6000, sample[100:2900]], sample)


def test_classifies_held_out_texts_with_bounded_training_sample(
    spark, without_broadcasts
):
    train_rows = [
        (n, generate_text(n, 200, syllables), lang)
        for (lang, syllables), count in zip(SYLLABLES.items(), (300, 2, 20))
        for n in range(count)
    ]
    profiles = train_language_profiles(
        make_documents(spark, train_rows), sample_docs=50, sample_bytes=4000
    )
    assert [profile.lang for profile in profiles] == sorted(SYLLABLES)
    assert max(profile.size for profile in profiles) == 4000

    labels = dict(enumerate([*SYLLABLES] * 30))
    rows = [
        (n, generate_text(-n - 999, 6, SYLLABLES[lang]).upper(), "wrong")
        for n, lang in labels.items()
    ]
    # The prefix is in a different language, so the full text must be scored.
    rows.append(
        (
            -1,
            generate_text(1, 2000, SYLLABLES["one"])
            + " "
            + generate_text(9, 9000, SYLLABLES["two"]),
        )
    )
    result_df = identify_languages(make_documents(spark, rows), profiles)
    assert to_dict(result_df, "doc_id", "lang_pred") == labels | {-1: "two"}


def test_predictions_and_scores_match_brute_force(spark):
    def normalize(text: str) -> bytes:
        return "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        ).encode()

    # Each text is a single passage, so it is the entire training sample for its language.
    samples = {
        lang: generate_text(1, 24, syllables) for lang, syllables in SYLLABLES.items()
    } | {"xx": "Ok"}
    texts = [
        generate_text(n, n + 1, syllables)
        for n in range(20)
        for syllables in SYLLABLES.values()
    ]
    texts += ["Ok!", "ok, 1 kalo", "日本語", f"{texts[-1]} {texts[-2]}"]
    expected = []
    for doc_id, text in enumerate(map(normalize, texts)):
        bits_per_byte = {}
        for lang, sample in zip(samples, map(normalize, samples.values())):
            bits = count_greedy_phrases(text, sample) * (math.log2(len(sample)) + 4)
            bits_per_byte[lang] = (
                bits + 8 * sum(byte not in sample for byte in text)
            ) / len(text)
        best_lang = min(sorted(bits_per_byte), key=bits_per_byte.get)
        score = 4 ** -bits_per_byte[best_lang] / sum(
            4**-rate for rate in [*bits_per_byte.values(), 8]
        )
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(score),
                pytest.approx(bits_per_byte[best_lang]),
            )
        )

    profiles = train_language_profiles(
        make_documents(spark, [(0, t, lang) for lang, t in samples.items()])
    )
    assert (
        sorted_rows(
            identify_languages(make_documents(spark, enumerate(texts)), profiles)
        )
        == expected
    )


def test_score_is_lower_for_mixed_and_unknown_languages(spark):
    train_rows = [
        (0, generate_text(0, 2000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    text_one, text_two = (
        generate_text(-5, 300, SYLLABLES[lang]) for lang in ("one", "two")
    )
    rows = enumerate(
        [text_one, f"{text_one} {text_two}", generate_text(-5, 300, "ta ru sek nol")]
    )
    result_df = identify_languages(
        make_documents(spark, rows),
        train_language_profiles(make_documents(spark, train_rows)),
    )
    scores = to_dict(result_df, "doc_id", "score")
    assert scores[0] > 0.9 and scores[1] < 0.6 and scores[2] < 0.1


def test_edge_cases_return_trained_language_or_undetermined(spark):
    rows = [*edge_case_rows(), (20, "12 + 34 🙂", "xx")]
    docs_df = make_documents(spark, rows)
    predictions = identify_languages(
        docs_df, train_language_profiles(docs_df)
    ).collect()
    assert sort_rows([row.doc_id] for row in predictions) == sort_rows(
        row[:1] for row in rows
    )
    for row in predictions:
        if row.doc_id in (3, 4, 5, 20):
            assert row[1:] == ("und", 0.0, None)
        else:
            assert row.lang_pred in ("de", "en", "es", "fr") and 0.25 <= row.score <= 1


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = make_documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    actual = sorted_rows(
        identify_languages(docs_df, train_language_profiles(docs_df)),
        "lang_pred",
        "score",
    )
    baseline_weight = 4 ** ((math.log2(11) + 4) / 11 - 8)
    assert actual == [("a", pytest.approx(1 / (2 + baseline_weight)))] * 2


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled_df = make_documents(spark, [(1, "some text")])
    empty_df = make_documents(spark, [])
    assert (
        train_language_profiles(unlabelled_df)
        == train_language_profiles(empty_df)
        == []
    )
    assert sorted_rows(identify_languages(unlabelled_df, [])) == [(1, "und", 0.0, None)]
    assert identify_languages(empty_df, []).count() == 0
