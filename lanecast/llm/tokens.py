"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lanecast.llm import corpus
from lanecast.llm.batches import (
    WordBatch,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
)
from lanecast.workspace import estimated_bytes

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_WORDS = 1_500_000
_TEXTS_PER_CALL = 4096
_INPUT_BYTES_PER_TASK = 128 * 2**20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into `max_length` pieces plus any remainder.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens and `ids`
    (packed little-endian unsigned 32-bit integers). `tokenizer_file` is the path to a `tokenizers`
    JSON file on the machine that submits the job.

    Use `by_word` only with tokenizers that discard whitespace and never use context across it. Each
    task then encodes each distinct word once, which gives the same ids several times faster.

    A null or empty text produces one piece containing only `end_id`. Rows are split independently,
    even if their ids are null or duplicated. Other columns are ignored, and empty input gives empty
    output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (_CachedWordEncoder if by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json.value)
        )
        for batch in split_text_batches(batches, encoder.slice_bytes):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    def tokenize_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_batches(batches)
        # The idle Python worker stays alive, and the executor needs its memory for later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    rows = docs.select(corpus.doc_id(), corpus.text())
    if by_word:
        # Coalesce to avoid re-encoding the same common words in many small tasks.
        n_partitions = math.ceil(estimated_bytes(docs) / _INPUT_BYTES_PER_TASK)
        rows = rows.coalesce(min(max(n_partitions, sc.defaultParallelism), 2**31 - 1))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return rows.mapInArrow(tokenize_and_release_memory, schema)


class _TextEncoder:
    slice_bytes = 2**18

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        id_lists = self._id_lists(texts)
        return id_lists.flatten().to_numpy(), sizes_to_offsets(
            id_lists.value_lengths().to_numpy()
        )

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(raw_texts), _TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in raw_texts[start : start + _TEXTS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


class _CachedWordEncoder(_TextEncoder):
    """Encoder that caches token ids for the first words it sees, which are mostly the common ones.

    The cache stays chunked because concatenating it would hold two copies in memory.
    """

    slice_bytes = 3 * 2**20

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = [pa.array([], pa.large_binary())]
        self._ids = [pa.array([], _ID_LIST_TYPE)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        encoded = words.as_array().dictionary_encode()
        # To minimize memory, hash the batch's small vocabulary and probe it with the cached words.
        cache_matches = pc.index_in(pa.chunked_array(self._words), encoded.dictionary)
        hit_indices = cache_matches.drop_null().to_numpy()
        positions = np.full(len(encoded.dictionary), -1)
        positions[hit_indices] = np.arange(len(hit_indices))
        new_words = encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(new_words))

        cached_ids = pa.chunked_array(self._ids).filter(cache_matches.is_valid())
        new_ids = self._id_lists(new_words)
        if len(cache_matches) + len(new_words) <= _REMEMBERED_WORDS:
            self._words.append(new_words)
            self._ids.append(new_ids)
        id_lists = (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(positions)
            .take(encoded.indices)
        )
        word_offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        return id_lists.flatten().to_numpy(), word_offsets[words.firsts]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    packed_ids = binary_array(
        ids.astype(ID_TYPE, copy=False), sizes_to_offsets(lengths) * ID_TYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": packed_ids.cast(pa.binary()),
        }
    )
