"""Vectorised text processing on flat NumPy arrays, avoiding per-word Python code in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

# Byte translation tables. Any byte mapped to a space is a word delimiter.
KEEP_CASE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWER_CASE = KEEP_CASE.lower()
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)

# Per-row overhead, so that empty texts also count towards the batch size.
BYTES_PER_ROW = 16
_SLICE_BYTES = 2 * 2**20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text`, never splitting a row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + BYTES_PER_ROW
        )
        slice_ids = sizes_to_offsets(sizes)[:-1] // target_bytes
        for start, end in zip(*find_runs(slice_ids)):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label, in ascending order, with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    for start, end in zip(*find_runs(labels[order])):
        yield int(labels[order[start]]), order[start:end]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_texts(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `terminator`, and return the bytes and offsets."""
    terminator, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), terminator, separator
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts in one contiguous buffer, each followed by exactly one space."""

    data: bytes
    offsets: np.ndarray
    """Word `i` and its space are `data[offsets[i]:offsets[i + 1]]`."""
    firsts: np.ndarray
    """Text `t` has the words from `firsts[t]` up to `firsts[t + 1]`."""

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = KEEP_CASE) -> WordBatch:
        raw, text_offsets = flatten_texts(texts, b" ")
        codes = np.frombuffer(raw.translate(translation), np.uint8)
        in_word = codes != SPACE
        after_word = np.concatenate([[False], in_word[:-1]])
        first_word_indices = np.searchsorted(
            np.flatnonzero(after_word & ~in_word), text_offsets
        )
        return cls.already_spaced(
            codes[in_word | after_word].tobytes(), first_word_indices
        )

    @classmethod
    def already_spaced(cls, data: bytes, first_word_indices: np.ndarray) -> WordBatch:
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE) + 1
        return cls(data, np.concatenate([[0], ends]), first_word_indices)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def as_array(self) -> pa.Array:
        """Return an array with one element per word, including its trailing space."""
        return binary_array(self.data, self.offsets)

    def as_texts(self) -> pa.Array:
        """Return an array with one element per text."""
        return binary_array(self.data, self.offsets[self.firsts])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))
