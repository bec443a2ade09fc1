"""Near-duplicate detection with SimHash, using a grid of segment popcounts for blocking.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a grid
point. Flipping a bit moves the point by one step, so the Manhattan distance between two points
never exceeds the Hamming distance between their fingerprints. Each fingerprint is replicated to
all cells within half the maximum distance of its point. Near-duplicates therefore share at least
one cell, where their exact Hamming distance is checked.

Fingerprints are deduplicated before blocking, and each task emits only enough edges to connect its
matches, so a group is never materialized as all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, isnull, lit, struct, xxhash64

from lanecast.llm import corpus
from lanecast.llm.batches import (
    LOWER_CASE,
    WordBatch,
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
)
from lanecast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from lanecast.workspace import fits_broadcast, stage

HASH_SEED = 42
_FINGERPRINT_BITS = 64
_VISITS_PER_BATCH = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each input row.

    A shingle is `shingle_words` space-joined words with A-Z lowercased; a shorter text is a single
    shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes,
    so ties give 0. Fingerprints are connected if their Hamming distance is at most `max_distance`,
    and `component_id` is the smallest doc_id in the connected component. A larger `segment_bits`
    means less replication but more candidates per cell.

    Texts that are null or contain no words get fingerprint 0 and are matched like any other.
    Repeated rows count as duplicates. Rows with a null id are matched too, and `component_id` is
    null only if every id in the group is null. Other columns are ignored, and empty input gives
    empty output.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, segment_bits)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    groups = corpus.join_lookup(
        clusters.drop("first"),
        stage(component_ids, "group-ids"),
        ["root"],
        xxhash64("fingerprint"),
    )
    return corpus.join_lookup(
        fingerprints,
        stage(groups, "groups"),
        ["fingerprint"],
        xxhash64("doc_id", "text_key"),
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by row hash. If the keys of
    the dropped rows fit in a broadcast, only texts with a duplicate (id, text) pair are shuffled.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, segment_bits)
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    rows = docs.select(corpus.row_struct(), corpus.doc_id(), corpus.text_key())
    # Plain non-null key columns let the window and the join share one shuffle of the texts.
    join_keys = ["no_id", "doc_id", "text_key"]
    fingerprints, canonical_keys, rows = (
        df.withColumn("no_id", isnull("doc_id")).fillna({"doc_id": 0})
        for df in (fingerprints, canonical_keys, rows)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(corpus.row_hash())
        )
        return (
            df.withColumn("repeat", row_number)
            .filter(F.col("repeat") == 1)
            .drop("repeat")
        )

    key_counts = (
        fingerprints.groupBy(*join_keys)
        .count()
        .join(canonical_keys.withColumn("stays", lit(1)), join_keys, "left")
    )
    affected_keys = stage(
        key_counts.filter("stays IS NULL OR count > 1"), "dropped-keys"
    )
    if not fits_broadcast(affected_keys):
        return deduplicate(rows).join(canonical_keys, join_keys, "semi").select("row.*")
    unaffected_rows = rows.join(broadcast(affected_keys), join_keys, "anti")
    duplicate_rows = rows.join(
        broadcast(affected_keys.filter("stays = 1")), join_keys, "semi"
    )
    return unaffected_rows.union(deduplicate(duplicate_rows)).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return (node, root) edges with the same connected components as the near-duplicate graph.

    `fingerprints` must have a single column of distinct longs.
    """
    grid = _PopcountGrid(max_distance, segment_bits)
    assignments = fingerprints.mapInArrow(grid.visits, "cell long, fingerprint long")
    return (
        assignments.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(grid.links, EDGE_SCHEMA)
    )


@dataclass(frozen=True)
class _PopcountGrid:
    """Blocking grid whose 64-bit cell ids store each segment's popcount in place of the segment."""

    max_distance: int
    segment_bits: int

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to every cell within ceil(max_distance / 2) of its own."""
        radius = math.ceil(self.max_distance / 2)
        max_cells = (2 * _FINGERPRINT_BITS // self.segment_bits + 1) ** radius
        chunk_size = max(_VISITS_PER_BATCH // max_cells, 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                fingerprints = batch.column(0).slice(start, chunk_size).to_numpy()
                cells, source_indices = self._cells_around(
                    fingerprints.view(np.uint64), radius
                )
                yield pa.record_batch(
                    {
                        "cell": cells.view(np.int64),
                        "fingerprint": fingerprints[source_indices],
                    }
                )

    def _cells_around(
        self, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate each Manhattan ball one coordinate at a time, tracking the remaining radius."""
        source_indices = np.arange(len(fingerprints))
        cells = np.zeros(len(source_indices), np.uint64)
        remaining = np.full(len(source_indices), radius, np.int8)
        deltas = np.arange(-radius, radius + 1, dtype=np.int8)
        for shift in np.arange(
            0, _FINGERPRINT_BITS, self.segment_bits, dtype=np.uint64
        ):
            segments = (fingerprints >> shift) & np.uint64(2**self.segment_bits - 1)
            counts = (
                np.bitwise_count(segments).astype(np.int8)[source_indices, None]
                + deltas
            )
            next_remaining = remaining[:, None] - np.abs(deltas)
            row, col = np.nonzero(
                (next_remaining >= 0) & (counts >= 0) & (counts <= self.segment_bits)
            )
            cells = cells[row] | (counts[row, col].astype(np.uint64) << shift)
            source_indices = source_indices[row]
            remaining = next_remaining[row, col]
        return cells, source_indices

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify each cell's candidate pairs and yield edges. Input must be sorted by cell."""
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            assignments = np.hstack(
                [pending, [column.to_numpy() for column in batch.columns]]
            )
            last_cell_start = np.searchsorted(assignments[0], assignments[0, -1])
            yield self._verified(*assignments[:, :last_cell_start])
            pending = assignments[:, last_cell_start:]
        yield self._verified(*pending)

    def _verified(self, cells: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        matches = [np.empty((2, 0), np.int64)]
        rows, offset = np.arange(len(cells)), 0
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(cells)]
            rows = rows[cells[rows] == cells[rows + offset]]
            pairs = np.stack([fingerprints[rows], fingerprints[rows + offset]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            matches.append(pairs[:, distances <= self.max_distance])
        return build_star_edges(*np.hstack(matches))


def _row_sort_key() -> Column:
    """Return a sort key that orders rows by doc_id (nulls last), then by text_key."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return each distinct fingerprint with its `first` row key and its component's `root`."""
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(_row_sort_key()).alias("first")
    )
    distinct_fingerprints = stage(distinct_fingerprints, "distinct-fingerprints")
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, segment_bits
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clusters = distinct_fingerprints.join(roots, "fingerprint", "left")
    return stage(
        clusters.withColumn("root", coalesce("root", "fingerprint")),
        "fingerprint-roots",
    )


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    rows = docs.select(corpus.doc_id(), corpus.text_key(), corpus.text())
    schema = "doc_id long, text_key long, fingerprint long"
    return stage(
        rows.mapInArrow(partial(_add_fingerprints, shingle_words), schema),
        "fingerprints",
    )


def _add_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        fingerprints = _compute_fingerprints(
            WordBatch.of(batch["text"], LOWER_CASE), shingle_words
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _compute_fingerprints(words: WordBatch, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.firsts[:-1], shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data, digest = words.data, xxhash.xxh64_intdigest
    hashes = [
        digest(data[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    hash_bytes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T.copy()

    has_words = shingle_counts > 0
    text_starts = sizes_to_offsets(shingle_counts)[:-1][has_words]
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat(
            (hash_bytes[bit // 8] >> bit % 8) & 1, text_starts, dtype=np.uint32
        )
        is_set = votes > shingle_counts[has_words] // 2
        fingerprints[has_words] |= is_set.astype(np.uint64) << np.uint64(bit)
    return fingerprints.view(np.int64)
