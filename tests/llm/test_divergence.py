from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm import vocabulary
from lanecast.llm.batches import WordBatch
from lanecast.llm.divergence import _scaled_share, audit_sources
from lanecast.llm.transducer import Transducer
from tests.comparing import sorted_rows
from tests.llm.samples import make_documents, lower_ascii, edge_case_rows, generate_text

TERMS = st.text("abé", min_size=1, max_size=5)


def brute_force(rows: list[tuple], min_documents: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    results = []
    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = compute_distribution(sum(sources.values(), Counter()), vocab)
        p_by_source = {
            source: compute_distribution(freqs, vocab)
            for source, freqs in sources.items()
        }
        for source, p in p_by_source.items():
            pairs = {
                o: sum(divergence(p[t], p_by_source[o][t]) for t in vocab)
                for o in sources
                if o != source
            }
            terms = {
                t: divergence(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                results += [
                    (lang, source, part, i, scores[i], rank)
                    for rank, i in enumerate(ranked, 1)
                ]
    return sorted(results)


@settings(deadline=None)
@given(st.sets(TERMS, min_size=1), st.lists(TERMS))
def test_transducer_is_minimal_and_maps_only_known_terms_to_ordinals(
    terms, extra_terms
):
    vocab = sorted(f"{term} ".encode() for term in terms)
    transducer = Transducer.from_bytes(Transducer.of(vocab).to_bytes())
    queries = [*terms, *extra_terms]
    actual = transducer.ordinals(
        WordBatch.of(pa.array(queries)), np.arange(len(queries))
    )
    assert actual.tolist() == [
        vocab.index(f"{t} ".encode()) if t in terms else -1 for t in queries
    ]

    prefixes = {term[:length] for term in vocab for length in range(len(term) + 1)}
    suffix_sets = {
        tuple(t.removeprefix(p) for t in vocab if t.startswith(p)) for p in prefixes
    }
    assert transducer.states == len(suffix_sets)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        *edge_case_rows(),
        *(
            (n, generate_text(n, 40, "ka lo É 🙂 ｚ"), "en", f"s{n % 3 and n % 7}")
            for n in range(90)
        ),
        *((n, f"tie_one,Tie2two {'x' * 3000}", "tied", f"s{n % 3}") for n in range(6)),
        (1, "12 + 34", "tied", "numbers"),
        (2, "too rare", "wordless", "a"),
        (3, None, "wordless", "b"),
        (4, "One", "", ""),
    ]


def test_audit_matches_brute_force(spark, rows):
    assert sorted_rows(
        audit_sources(make_documents(spark, rows), min_documents=3)
    ) == brute_force(rows, 3)


def test_audit_matches_brute_force_with_small_shards_and_no_broadcast_joins(
    spark, rows, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_ROWS_PER_WALK", 300)
    docs_df = make_documents(spark, rows)
    options = {"block_terms": 70, "band_sources": 3}
    for limit in (0, 2**20):
        result_df = audit_sources(docs_df, 3, broadcast_bytes=limit, **options)
        assert sorted_rows(result_df) == brute_force(rows, 3)


def test_scaled_share_is_exact_for_trillions_of_occurrences(spark):
    count, total = 7 * 10**12 + 1, 21 * 10**12 + 10
    df = spark.createDataFrame([(count, total)], "n long, mass long")
    assert (
        df.select(_scaled_share(df.n, "mass")).first()[0]
        == 1 + 10**9 * (count + 2) // total
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_documents(spark, [])).count() == 0
