from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanecast.llm import tokens
from lanecast.llm.packing import (
    assemble_sequences,
    pack_pieces,
    compute_packing_patterns,
)
from lanecast.llm.tokens import tokenize_into_pieces
from tests.comparing import sorted_rows
from tests.llm.samples import make_documents, sort_rows, edge_case_rows, generate_text


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), max_length):
            piece_tokens = np.array(ids[start : start + max_length], "<u4")
            pieces.append(
                (doc_id, start, len(piece_tokens), len(ids), piece_tokens.tobytes())
            )
    return sort_rows(pieces)


def assert_gapless(packed_rows: list, capacity: int) -> None:
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rows = [*edge_case_rows(), (20, "it's <|endoftext|>x 'S ́e 12,5 ΟΔΟΣ ?'ll　漢字")]
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), tokenizer_file(name), 2, 64, by_word
    )
    assert sorted_rows(pieces) == reference_chunks(rows, tokenizer_file(name), 64)


def test_full_word_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 150)
    monkeypatch.setattr(tokens._CachedWordEncoder, "slice_bytes", 500)
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    pieces = tokenize_into_pieces(
        make_documents(spark, rows, 1), tokenizer_file(), 2, 64, by_word=True
    )
    assert sorted_rows(pieces) == reference_chunks(rows, tokenizer_file(), 64)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 24:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    packs = [
        Counter(dict(pattern))
        for pattern in compute_packing_patterns(histogram, 24).elements()
    ]
    assert sum(packs, Counter()) == Counter(histogram)
    assert sorted(sum(pack.elements()) for pack in packs) == sorted(pack_lengths)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 90)))
def test_separating_copies_packs_all_pieces_within_capacity(histogram):
    packs = [
        Counter(dict(pattern))
        for pattern in compute_packing_patterns(histogram, 24, 3).elements()
    ]
    assert sum(packs, Counter()) == Counter(histogram)
    assert all(0 < sum(pack.elements()) <= 24 for pack in packs)


def test_pieces_round_trip_through_packed_sequences(spark, without_broadcasts):
    rows = [
        *edge_case_rows(),
        *((100 + n, generate_text(n, n % 50) if n % 3 else "tied") for n in range(300)),
    ]
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), tokenizer_file(), 2, 128, by_word=True
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "'x' AS piece", "'x' AS offset"), 128
    )
    packed_rows = packed_df.collect()
    assert_gapless(packed_rows, 128)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, 0).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in packed_rows
    ]
    assert sort_rows(unpacked) == reference_chunks(rows, tokenizer_file(), 128)
    assert {len(row.ids) for row in sequences.values()} == {4 * 128}
    assert sum(row.length for row in packed_rows) > 0.99 * 128 * len(sequences)
    repacked_df = pack_pieces(
        pieces.repartition(5).selectExpr("*", "'x' AS piece", "'x' AS offset"), 128
    )
    assert sorted_rows(repacked_df) == sort_rows(packed_rows)


@pytest.mark.parametrize(
    "length", ["1 + pmod(hash(id), 1500) * pmod(id, 7) DIV 6", "100L"]
)
def test_copies_of_a_piece_go_to_different_sequences(spark, length):
    pieces = spark.range(300).selectExpr(
        "id AS doc_id",
        "0L AS start",
        f"{length} AS length",
        "explode(array(0, 0, 0)) AS copy",
    )
    assignments = sorted_rows(
        pack_pieces(pieces, 4096, copies=3), "doc_id", "sequence_id"
    )
    assert len(set(assignments)) > 0.98 * len(assignments)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8)


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        make_documents(spark, []), tokenizer_file(), 2, 8, by_word=True
    )
    assert pack_pieces(pieces, 8).count() == 0
