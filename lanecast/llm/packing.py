"""Pack pieces into training sequences using shortest-pack-first histogram packing.

Lengths are processed in descending order and assigned to the packs with the most free space. Packs
with the same lengths are stored as one pattern with a count, so planning cost is independent of
the number of pieces. Each slot in a pattern maps to a set of ranks among the pieces of its length,
and pieces are assigned to slots by joining on rank.

Copies of a piece should not share a sequence, where a model could predict one from the other.
Copies have consecutive ranks, which are assigned round-robin to different packs.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from lanecast.llm import corpus
from lanecast.llm.tokens import ID_TYPE
from lanecast.operators.ranking import with_position

PackingPattern = tuple[tuple[int, int], ...]
"""The contents of a pack as (length, piece count) pairs, longest first."""

_SLOT_COLUMNS = (
    *("length", "first_rank", "end_rank", "round_size"),
    *("first_turn", "packs", "first_sequence", "first_offset"),
)


def pack_pieces(pieces: DataFrame, capacity: int, copies: int = 1) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to rows of doc_id, start and length.

    Up to `copies` copies of a piece go to different sequences, unless that requires extra sequences.

    Pieces of equal length are ordered by id (nulls first), start and content, so the result is
    deterministic. Duplicate rows are each packed. Other columns are preserved, and existing
    `sequence_id` or `offset` columns are overwritten. Empty input returns an empty result. Raises
    ValueError if a length is not between 1 and `capacity`.
    """
    rows = pieces.select(
        corpus.row_struct(), col("length").cast("long"), "doc_id", "start"
    )
    key_columns = {"content": corpus.row_hash(), "piece": monotonically_increasing_id()}
    staged = corpus.stage_texts(rows.withColumns(key_columns), "pieces")

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    # Each length adds only a few patterns, so the size of this table depends only on capacity.
    slots = list(_assign_slots(compute_packing_patterns(histogram, capacity, copies)))
    slots = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=_SLOT_COLUMNS)
    )

    ranked = with_position(
        staged.drop("row"), ["length", "doc_id", "start", "content", "piece"]
    )
    pack_index = (col("position") - col("first_rank")) % col("round_size") - col(
        "first_turn"
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("position >= first_rank AND position < end_rank")
        .filter((pack_index >= 0) & (pack_index < col("packs")))
        .select(
            "piece",
            (col("first_sequence") + pack_index).alias("sequence_id"),
            expr(
                "first_offset + (position - first_rank) DIV round_size * length AS offset"
            ),
        )
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    joined = staged.select("piece", "row").join(assignments, "piece")
    return joined.select(output_row.alias("row")).select("row.*")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: sequence_id, its pieces' `doc_ids` and `lengths`, and padded `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int, copies: int = 1
) -> Counter[PackingPattern]:
    """Return the number of packs per pattern, given a `histogram` of piece counts by length.

    Each length is assigned to the `copies` shortest packs at once. To have that many with free
    space, packs that will be needed anyway are opened early.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []
    unopened = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )

    def push_packs(used: int, pattern: PackingPattern, n_packs: int) -> None:
        if n_packs:
            heapq.heappush(pack_heap, (used, pattern, n_packs))

    for length, remaining in sorted(histogram.items(), reverse=True):
        per_pack = capacity // length
        while remaining:
            selected, shortfall = [], min(copies, remaining)
            while shortfall > 0 and pack_heap and pack_heap[0][0] + length <= capacity:
                selected.append(heapq.heappop(pack_heap))
                shortfall -= selected[-1][2]
            if not selected and (full_packs := remaining // per_pack) >= copies:
                # Only the new packs can fit this length, so fill them in one step.
                push_packs(per_pack * length, ((length, per_pack),), full_packs)
                remaining = remaining - full_packs * per_pack
                unopened = unopened - full_packs
                continue
            # Open the final packs together, or the last one would get all the shortest pieces.
            requested = (
                unopened
                if shortfall > 0 and unopened < 2 * copies
                else min(shortfall, unopened)
            )
            new_packs = max(requested, 0 if selected else 1)
            unopened -= new_packs
            for used, pattern, n_packs in [*selected, (0, (), new_packs)]:
                assigned = min(n_packs, remaining)
                push_packs(used, pattern, n_packs - assigned)
                push_packs(used + length, _extend_pattern(pattern, length), assigned)
                remaining -= assigned

    patterns: Counter[PackingPattern] = Counter()
    for _, pattern, n_packs in pack_heap:
        patterns[pattern] += n_packs
    return patterns


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, repeats = pattern[-1] if pattern else (0, 0)
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _assign_slots(patterns: Mapping[PackingPattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield slots that map global piece ranks (1-based, ordered by length) to packs and offsets.

    Pieces of each length are assigned round-robin to the packs that still need that length. A slot
    gives a pattern's positions within consecutive rounds that all cover the same packs.
    """
    groups_by_length = defaultdict(list)
    sequence_id = 0
    for pattern, n_packs in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, repeats in pattern:
            groups_by_length[length].append((repeats, n_packs, sequence_id, offset))
            offset += length * repeats
        sequence_id += n_packs

    rank = 1
    for length, pending in sorted(groups_by_length.items()):
        rounds_done, pending = 0, sorted(pending, reverse=True)
        while pending := [group for group in pending if group[0] > rounds_done]:
            rounds = min(pending)[0] - rounds_done
            round_size = sum(n_packs for _, n_packs, *_ in pending)
            rank_range = (rank, rank + rounds * round_size)
            round_offset = 0
            for _, n_packs, sequence_id, offset in pending:
                yield length, *rank_range, round_size, round_offset, n_packs, sequence_id, offset + rounds_done * length
                round_offset += n_packs
            rank, rounds_done = rank_range[1], rounds_done + rounds
