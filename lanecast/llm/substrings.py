"""Exact substring deduplication by super-k-mer partitioning, keeping the first occurrence.

A window is `window` consecutive words, and its minimiser is the smallest hash of the n-grams it
contains. Equal windows have equal minimisers, so bucketing by minimiser co-locates them. Adjacent
windows usually share a minimiser, and each such run (a super-k-mer) is shuffled as one string. This
shuffles about 3x the input text, compared with 20x for individual windows. Each bucket sorts its
windows and compares the actual words, so hash collisions cannot cause false positives.

Two techniques limit bucket size. First, super-k-mers are deduplicated both map-side (per input
slice) and reduce-side, keeping only the earliest. Second, bucket sizes are measured up front to
detect skew, such as that caused by boilerplate surrounded by varying text. A skewed bucket offloads
its largest cells (sub-buckets of minimisers), whose windows are redistributed to overflow buckets
by their full-window hash.

As the bucket count grows, each slice sends less data to each bucket, until packets are too small to
compress on their own. All packets therefore share one compression dictionary, which affects only
their size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    zeroifnull,
)

from lanecast.llm import corpus
from lanecast.llm.batches import (
    KEEP_CASE,
    SPACE,
    WordBatch,
    flatten_texts,
    sizes_to_offsets,
    find_runs,
    split_text_batches,
)

# Row indices into an array of word spans. This is also the sort order that defines "earlier".
_DOC_ID, _TEXT_KEY, _START, _LENGTH = range(4)
_SPAN_COLUMNS = ["order", "text_key", "start", "length"]

_MAX_DOC_ID = 2**63 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 8 * 2**20
_CELLS_PER_BUCKET = 32
_BUCKET_SKEW_FACTOR = 1.25
_DICTIONARY_BYTES = 2**17
_DICTIONARY_SAMPLES = 20_000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    minimiser: int = 4,
    bucket_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document.
    Windows are matched against the original input. `minimiser` (the n-gram length in words) and
    `bucket_bytes` (how much data a task sorts at once) affect only performance.

    Returns doc_id, text, n_words, n_removed and `removed` (half-open ranges of word positions) for
    each input row. Retained words keep their trailing whitespace.

    Null texts are treated as empty, and texts shorter than a window are kept. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash. Other columns are ignored, and empty input gives empty
    output.
    """
    order = coalesce(corpus.doc_id(), lit(_MAX_DOC_ID)).alias("order")
    rows = docs.select(corpus.doc_id(), order, corpus.text_key(), corpus.text())
    plan = _plan_buckets(
        rows, _PartitionPlan(window, min(minimiser, window)), bucket_bytes
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _find_duplicate_spans(batches, plan, bucket_bytes):
            yield pa.record_batch(list(_merge_spans(spans)), names=_SPAN_COLUMNS)

    packets = rows.drop("doc_id").mapInArrow(
        plan.packets, "bucket int, heads binary, words binary"
    )
    duplicate_spans = (
        packets.repartitionById(plan.buckets + plan.spare_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_duplicates, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
        )
    )
    spans_by_doc = duplicate_spans.groupBy("order", "text_key").agg(
        collect_set(array("start", "length")).alias("stretches")
    )
    docs_with_spans = rows.join(spans_by_doc, ["order", "text_key"], "left")
    return docs_with_spans.select("doc_id", "text", "stretches").mapInArrow(
        _remove_spans_from_batches,
        "doc_id long, text string, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>",
    )


@dataclass(frozen=True)
class _PartitionPlan:
    """Plan for grouping windows into super-k-mers and assigning them to buckets.

    A minimiser maps to one of the `buckets` and to a cell within it. `crowded` holds one bitmask
    per bucket, marking the skewed cells whose windows overflow to the `spare_buckets`.
    """

    window: int
    minimiser: int
    buckets: int = 1
    spare_buckets: int = 0
    crowded: np.ndarray | None = None
    dictionary: bytes = b""

    def dictionaries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Train a compression dictionary on a task's first slice if it has enough distinct text."""
        for batch in islice(split_text_batches(batches, _SLICE_BYTES), 1):
            strings = list(filter(None, self._super_kmers(batch)[2]))
            samples = strings[:: len(strings) // _DICTIONARY_SAMPLES + 1]
            if len(samples) >= 1000 and sum(map(len, samples)) >= 4 * _DICTIONARY_BYTES:
                dictionary = zstandard.train_dictionary(
                    _DICTIONARY_BYTES, samples, k=64, d=6
                )
                yield pa.record_batch({"dictionary": [dictionary.as_bytes()]})

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate the shuffle bytes per cell, both as super-k-mers and as individual windows."""
        for batch in split_text_batches(batches, _SLICE_BYTES):
            partition_keys, heads, strings = self._super_kmers(batch)
            sizes = np.fromiter(map(len, strings), np.int64, len(strings))
            lengths = np.abs(heads[_LENGTH])
            window_bytes = sizes * (lengths - self.window + 1) * self.window // lengths
            cells, inverse = np.unique(self._cells(partition_keys), return_inverse=True)
            sums = (
                np.bincount(inverse, weights).astype(np.int64)
                for weights in (sizes, window_bytes)
            )
            yield pa.record_batch(
                [cells, *sums], names=["cell", "bytes", "window_bytes"]
            )

    def packets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one compressed row (a packet) per input slice and bucket."""
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compress_heads = zstandard.ZstdCompressor(level=3).compress
        compress_words = zstandard.ZstdCompressor(
            5, compression_dict, write_dict_id=False
        ).compress
        for batch in split_text_batches(batches, _SLICE_BYTES):
            partition_keys, heads, strings = self._super_kmers(batch)
            overflow_buckets = self.buckets + partition_keys % max(
                self.spare_buckets, 1
            )
            buckets = np.where(
                partition_keys < 0, overflow_buckets, partition_keys % self.buckets
            ).astype(np.int32)
            bucket_order = np.argsort(buckets, kind="stable")
            starts, ends = find_runs(buckets[bucket_order])
            groups = [bucket_order[start:end] for start, end in zip(starts, ends)]
            compressed_heads = [
                compress_heads(heads[:, indices].tobytes()) for indices in groups
            ]
            compressed_words = [
                compress_words(b"".join(strings[indices])) for indices in groups
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_order[starts]],
                    "heads": pa.array(compressed_heads, pa.binary()),
                    "words": pa.array(compressed_words, pa.binary()),
                }
            )

    def _super_kmers(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, span header (`heads`) and text of each super-k-mer.

        A duplicate of an earlier super-k-mer in the batch is marked with a negated length and empty
        text. It is partitioned by document so that duplicates do not accumulate in one bucket.
        """
        words = WordBatch.of(batch["text"])
        starts = words.window_starts(self.window)
        partition_keys = self._routes(words, starts)
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (partition_keys[1:] != partition_keys[:-1]) | np.isin(
            starts[1:], words.firsts
        )
        run_starts = starts[is_run_start]
        partition_keys = partition_keys[is_run_start]
        lengths = (
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
            + self.window
            - 1
        )

        doc_indices = np.searchsorted(words.firsts, run_starts, side="right") - 1
        doc_ids, text_keys = (
            batch[name].to_numpy()[doc_indices] for name in ("order", "text_key")
        )
        heads = np.stack(
            [doc_ids, text_keys, run_starts - words.firsts[doc_indices], lengths]
        )
        bounds = zip(
            words.offsets[run_starts].tolist(),
            words.offsets[run_starts + lengths].tolist(),
        )
        strings = np.array([words.data[start:end] for start, end in bounds], object)

        is_first, is_duplicate = _find_first_occurrences(
            _dictionary_encode(pa.array(strings, pa.large_binary())), heads
        )
        heads[_LENGTH, is_duplicate] *= -1
        strings[is_duplicate] = b""
        partition_keys[is_duplicate] = (
            doc_ids[is_duplicate] ^ text_keys[is_duplicate]
        ) & _MAX_DOC_ID
        keep_mask = is_first | is_duplicate
        return partition_keys[keep_mask], heads[:, keep_mask], strings[keep_mask]

    def _routes(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        """Key each window by its minimiser, or by a negative full-window hash in skewed cells."""
        encoded = words.as_array().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        ngram_hashes = _sliding_reduce(
            word_hashes[encoded.indices.to_numpy()], self.minimiser, _mix
        )
        ngrams_per_window = self.window - self.minimiser + 1
        partition_keys = (
            _sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[starts].view(
                np.int64
            )
            & _MAX_DOC_ID
        )
        if self.spare_buckets:
            bits, buckets = np.divmod(self._cells(partition_keys), self.buckets)
            is_skewed = (self.crowded[buckets] >> bits & 1).astype(bool)
            window_hashes = _sliding_reduce(ngram_hashes, ngrams_per_window, _mix).view(
                np.int64
            )
            partition_keys[is_skewed] = window_hashes[starts[is_skewed]] | ~_MAX_DOC_ID
        return partition_keys

    def _cells(self, partition_keys: np.ndarray) -> np.ndarray:
        """Map keys to cells. Minimisers are biased low, but their low bits are still uniform."""
        return partition_keys % (self.buckets * _CELLS_PER_BUCKET)


def _plan_buckets(
    rows: DataFrame, plan: _PartitionPlan, bucket_bytes: int
) -> _PartitionPlan:
    """Choose the bucket count, measure bucket sizes, and move skewed cells to overflow buckets.

    The driver collects only a few bytes per bucket, less than Spark's own per-partition overhead.
    """
    texts = rows.drop("doc_id")
    dictionary_row = texts.mapInArrow(plan.dictionaries, "dictionary binary").first()
    [text_bytes] = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    windows_per_super_kmer = (plan.window - plan.minimiser + 2) / 2
    shuffle_bytes = text_bytes * (1 + (plan.window - 1) / windows_per_super_kmer)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    plan = replace(
        plan, buckets=max(math.ceil(shuffle_bytes / bucket_bytes), parallelism)
    )

    running_size_window = Window.partitionBy("bucket").orderBy("bytes", "cell")
    skewed_buckets = (
        texts.mapInArrow(plan.loads, "cell long, bytes long, window_bytes long")
        .groupBy("cell", (col("cell") % plan.buckets).alias("bucket"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("window_bytes").alias("window_bytes"))
        .withColumn("load", F.sum("bytes").over(running_size_window))
        .filter(col("load") > _BUCKET_SKEW_FACTOR * bucket_bytes)
        .groupBy("bucket")
        .agg(
            bit_or(expr(f"shiftleft(1L, cell DIV {plan.buckets})")),
            F.sum("window_bytes"),
        )
    )
    buckets, cell_masks, overflow_bytes = (
        column.to_numpy() for column in skewed_buckets.toArrow().columns
    )
    skew_masks = np.zeros(plan.buckets, np.uint32)
    skew_masks[buckets] = cell_masks
    return replace(
        plan,
        spare_buckets=math.ceil(overflow_bytes.sum() / bucket_bytes),
        crowded=skew_masks,
        dictionary=bytes(dictionary_row.dictionary) if dictionary_row else b"",
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], plan: _PartitionPlan, bucket_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the word spans covered by duplicate windows in one bucket's packets."""
    compression_dict = zstandard.ZstdCompressionDict(plan.dictionary)
    decompress_heads = zstandard.ZstdDecompressor().decompress
    decompress_words = zstandard.ZstdDecompressor(compression_dict).decompress
    buffered_heads = []
    known_duplicates = []
    data = bytearray()
    buffer_limit = 2 * bucket_bytes
    for batch in batches:
        for packet in batch.to_pylist():
            heads = np.frombuffer(decompress_heads(packet["heads"]), np.int64)
            heads = heads.reshape(len(_SPAN_COLUMNS), -1)
            known_duplicates.append(heads[:, heads[_LENGTH] < 0])
            buffered_heads.append(heads[:, heads[_LENGTH] > 0])
            data += decompress_words(packet["words"])
            if len(data) > buffer_limit:
                duplicates, heads, data = _deduplicate_super_kmers(
                    np.hstack(buffered_heads), data
                )
                buffered_heads = [heads]
                buffer_limit = max(buffer_limit, 2 * len(data))
                yield duplicates
        spans = np.hstack(known_duplicates)
        spans[_LENGTH] *= -1
        yield spans
        known_duplicates.clear()
    yield _find_duplicate_windows(np.hstack(buffered_heads), data, plan.window)


def _deduplicate_super_kmers(
    heads: np.ndarray, data: bytearray
) -> tuple[np.ndarray, np.ndarray, bytearray]:
    """Return the spans of duplicate super-k-mers, and the headers and text of first occurrences."""
    strings = WordBatch.already_spaced(
        data, sizes_to_offsets(heads[_LENGTH])
    ).as_texts()
    is_first, is_duplicate = _find_first_occurrences(_dictionary_encode(strings), heads)
    unique_data, _ = flatten_texts(strings.filter(is_first), b"")
    return heads[:, is_duplicate], heads[:, is_first], bytearray(unique_data)


def _find_duplicate_windows(
    heads: np.ndarray, data: bytearray, window: int
) -> np.ndarray:
    """Return the spans of windows that duplicate an earlier window in these super-k-mers."""
    words = WordBatch.already_spaced(data, sizes_to_offsets(heads[_LENGTH]))
    starts, content_ids = _find_candidate_windows(words, window)
    super_kmer_indices = np.searchsorted(words.firsts, starts, side="right") - 1
    windows = heads[:, super_kmer_indices]
    windows[_START] += starts - words.firsts[super_kmer_indices]
    windows[_LENGTH] = window
    _, is_duplicate = _find_first_occurrences(content_ids, windows)
    return windows[:, is_duplicate]


def _find_candidate_windows(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of candidate duplicate windows, and ids that only equal windows share."""
    word_ids = _dictionary_encode(words.as_array())
    starts = words.window_starts(window)
    hashes = _sliding_reduce(word_ids.astype(np.uint64), window, _mix)[starts]
    hash_order = np.argsort(hashes)
    counts = np.subtract(*find_runs(hashes[hash_order])[::-1])
    starts = starts[hash_order[np.repeat(counts > 1, counts)]]
    if not len(starts):
        return starts, starts
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, window)[starts]
    as_bytes = windows.view(f"V{window * word_ids.itemsize}").ravel()
    return starts, np.unique(as_bytes, return_inverse=True)[1]


def _find_first_occurrences(
    content_ids: np.ndarray, stretches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first span of each content id and for its strictly later duplicates.

    Spans in neither mask come from repeated copies of the same input row.
    """
    order = np.lexsort(
        [stretches[_START], stretches[_TEXT_KEY], stretches[_DOC_ID], content_ids]
    )
    starts, ends = find_runs(content_ids[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[starts], ends - starts)
    return first_indices == np.arange(len(order)), (
        stretches != stretches[:, first_indices]
    ).any(axis=0)


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    """Return the dictionary index of each string. Only equal strings share an index."""
    return strings.dictionary_encode().indices.to_numpy()


def _merge_spans(stretches: np.ndarray) -> np.ndarray:
    """Sort spans and merge each into its predecessor if they overlap or are adjacent."""
    stretches = stretches[:, np.lexsort(stretches[::-1])]
    ends = stretches[_START] + stretches[_LENGTH]
    is_run_start = np.ones(len(ends), bool)
    is_new_doc = (stretches[:_START, 1:] != stretches[:_START, :-1]).any(axis=0)
    is_run_start[1:] = is_new_doc | (stretches[_START, 1:] > ends[:-1])
    merged = stretches[:, is_run_start]
    merged[_LENGTH] = (
        np.maximum.reduceat(ends, np.flatnonzero(is_run_start)) - merged[_START]
    )
    return merged


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranges_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_text_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        cleaned_texts, word_counts, removed = zip(
            *map(_remove_spans, texts, batch["stretches"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in ranges) for ranges in removed
                ],
                "removed": pa.array(removed, ranges_type),
            }
        )


def _remove_spans(
    text: bytes, stretches: list | None
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Return the text with the spans removed, its original word count, and the merged ranges."""
    in_word = np.frombuffer(b" " + text.translate(KEEP_CASE), np.uint8) != SPACE
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    removed: list[tuple[int, int]] = []
    for start, length in sorted(stretches or []):
        if removed and start <= removed[-1][1]:
            removed[-1] = (removed[-1][0], max(removed[-1][1], start + length))
        else:
            removed.append((start, start + length))
    byte_offsets = [
        0,
        *(word_starts[word] for bounds in removed for word in bounds),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return cleaned_text, len(word_starts) - 1, removed
