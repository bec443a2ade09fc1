"""Feature hashing of texts into bags of subwords: whole words and their character n-grams.

Words are lowercased and given a boundary marker at each end, so "idiot" and the out-of-vocabulary
"idiiot" still share " id", "idi", " idi", "iot", "ot " and "iot ".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanecast.llm.batches import (
    SPACE,
    WordBatch,
    flatten_texts,
    sizes_to_offsets,
    concat_ranges,
)

# Digits, '@' and '$' replace letters in obfuscated words. Other ASCII symbols are word separators.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() or b in b"@$" else SPACE for b in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WEIGHT_UNIT = 2.0**-16


@dataclass(frozen=True)
class SubwordHasher:
    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 20

    @property
    def buckets(self) -> int:
        return 2**self.bucket_bits

    def of(self, texts: pa.Array) -> SubwordBags:
        words = WordBatch.of(pc.utf8_lower(texts), _WORD_BYTES)
        encoded = words.as_array().dictionary_encode()
        vocab_bytes = b" " + flatten_texts(encoded.dictionary, b"")[0]
        code_points = np.frombuffer(vocab_bytes.decode().encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(code_points == SPACE)
        return SubwordBags(
            self._table(code_points, boundaries),
            boundaries,
            encoded.indices.to_numpy(),
            words.counts,
        )

    def _table(self, code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        n_positions = len(code_points) - 1
        remaining_chars = np.repeat(
            boundaries[1:] + 1, np.diff(boundaries)
        ) - np.arange(n_positions)
        padded = np.pad(code_points, (0, self.longest))
        table = np.full((self.longest - self.shortest + 2, n_positions), -1, np.int32)
        hashes = np.zeros(n_positions, np.uint32)
        for length in range(1, self.longest + 1):
            hashes = _mix_hash(hashes + padded[length - 1 : length - 1 + n_positions])
            if length >= self.shortest:
                np.copyto(
                    table[length - self.shortest],
                    self._bucket(hashes),
                    where=remaining_chars >= length,
                )
        positional_hashes = _mix_hash(
            _mix_hash(code_points[:-1]) + remaining_chars.astype(np.uint32)
        )
        word_hashes = np.add.reduceat(
            positional_hashes, boundaries[:-1], dtype=np.uint32
        )
        table[-1, boundaries[:-1]] = self._bucket(word_hashes)
        return table

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * _HASH_MULTIPLIER >> np.uint32(32 - self.bucket_bits)).view(
            np.int32
        )


@dataclass(frozen=True)
class SubwordBags:
    """Hashed subwords for a batch of texts, computed once per distinct word."""

    table: np.ndarray
    """Hash buckets of the subwords starting at each character of the vocabulary, or -1 if none."""
    marks: np.ndarray
    """Word boundaries: vocabulary word `w` covers character positions `marks[w]:marks[w + 1]`."""
    codes: np.ndarray
    """Vocabulary index of each word, concatenated across all texts."""
    counts: np.ndarray
    """The number of words in each text."""

    def weighed(self, bucket_weights: np.ndarray) -> WordWeightSums:
        """Sum `bucket_weights` over each word's subwords and return prefix sums over the words."""
        padded_weights = np.append(bucket_weights, 0)
        quantized_weights = np.rint(
            sum(padded_weights[row] for row in self.table) / _WEIGHT_UNIT
        ).astype(np.int64)
        subword_counts = (self.table >= 0).sum(axis=0)
        return WordWeightSums(
            self._running(quantized_weights),
            self._running(subword_counts),
            sizes_to_offsets(self.counts),
        )

    def shares(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct hash buckets and their relative frequencies."""
        features = []
        for word_ids in np.split(self.codes, np.cumsum(self.counts)[:-1]):
            unique_ids, word_counts = np.unique(word_ids, return_counts=True)
            lengths = self.marks[unique_ids + 1] - self.marks[unique_ids]
            entries = self.table[:, concat_ranges(self.marks[unique_ids], lengths)]
            weights = np.broadcast_to(np.repeat(word_counts, lengths), entries.shape)[
                entries >= 0
            ]
            buckets, inverse = np.unique(entries[entries >= 0], return_inverse=True)
            frequencies = np.bincount(inverse, weights) / weights.sum()
            features.append((buckets, frequencies.astype(np.float32)))
        return features

    def _running(self, position_values: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(
            np.add.reduceat(position_values, self.marks[:-1])[self.codes]
        )


@dataclass(frozen=True)
class WordWeightSums:
    """Prefix sums over the words of a batch of texts, used to compute any span's mean weight.

    The sums are integers, so a text's means and ties do not depend on the preceding texts.
    """

    weights: np.ndarray
    subwords: np.ndarray
    firsts: np.ndarray
    """Word offsets: text `t` covers words `firsts[t]:firsts[t + 1]`."""

    def means(self) -> np.ndarray:
        """Return the mean subword weight of each text, or 0 if it has no subwords."""
        return self._means(self.firsts[:-1], self.firsts[1:])

    def heaviest_runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and mean weight of each text's highest-mean window of `width` words.

        Ties resolve to the first window. A text shorter than `width` is a single window.
        """
        counts = np.diff(self.firsts)
        n_windows = np.maximum(counts - width + 1, 1)
        starts = concat_ranges(self.firsts[:-1], n_windows)
        window_offsets = sizes_to_offsets(n_windows)[:-1]
        means = self._means(
            starts, starts + np.repeat(np.minimum(counts, width), n_windows)
        )
        max_means = np.maximum.reduceat(means, window_offsets)
        max_indices = np.flatnonzero(means == np.repeat(max_means, n_windows))
        return (
            max_indices[np.searchsorted(max_indices, window_offsets)] - window_offsets,
            max_means,
        )

    def _means(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        subword_counts = np.maximum(self.subwords[ends] - self.subwords[starts], 1)
        return (
            (self.weights[ends] - self.weights[starts]) * _WEIGHT_UNIT / subword_counts
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint32(15)
