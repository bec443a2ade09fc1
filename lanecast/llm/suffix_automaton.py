"""Build a suffix automaton from a sample text and parse other texts into its substrings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lanecast.llm.batches import concat_ranges

_ROOT_STATE = 0
_LANE_LENGTH = 512
_WARMUP_LENGTH = 64
# Pads the last lane of each text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class Lanes:
    """Texts split into fixed-length chunks (lanes) for vectorized processing with NumPy."""

    symbols: np.ndarray
    """Byte `i` of lane `j` is `symbols[i, j]`."""
    owners: np.ndarray
    """The index of the text that each lane belongs to."""
    texts: int

    @classmethod
    def of(cls, data: bytes, offsets: np.ndarray) -> Lanes:
        sizes = np.diff(offsets)
        lane_counts = -(-sizes // _LANE_LENGTH)
        remaining = (
            np.repeat(sizes, lane_counts)
            - concat_ranges(np.zeros_like(lane_counts), lane_counts) * _LANE_LENGTH
        )
        symbols = np.full((len(remaining), _LANE_LENGTH), _PADDING_BYTE, np.uint8)
        symbols[np.arange(_LANE_LENGTH) < remaining[:, None]] = np.frombuffer(
            data, np.uint8
        )
        return cls(
            symbols.T.copy(), np.repeat(np.arange(len(sizes)), lane_counts), len(sizes)
        )


def build_edges(sample: bytes) -> np.ndarray:
    """Build the sample's suffix automaton as (source state, byte, target state) rows.

    The automaton accepts exactly the sample's substrings. It is built incrementally and has fewer
    than two states and three edges per byte.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = _ROOT_STATE

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        suffix = last
        last = add_state({}, _ROOT_STATE, lengths[last] + 1)
        while suffix >= 0 and byte not in transitions[suffix]:
            transitions[suffix][byte] = last
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        suffix_links[last] = target = transitions[suffix][byte]
        if lengths[target] > lengths[suffix] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[suffix] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while suffix >= 0 and transitions[suffix][byte] == target:
                transitions[suffix][byte] = clone
                suffix = suffix_links[suffix]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Count the phrases in each text's greedy longest-match parse. An unseen byte is one phrase.

    Each lane starts in the previous lane's end state. That state is predicted from a short warm-up,
    and the few mispredicted lanes are rerun, so the count is exact.
    """
    table, byte_to_column = _build_transition_table(edges)
    codes = byte_to_column[lanes.symbols]
    is_continuation = np.diff(lanes.owners, prepend=-1) == 0

    def propagate_states(end_states: np.ndarray) -> np.ndarray:
        return np.where(is_continuation, np.roll(end_states, 1), _ROOT_STATE)

    start_states = propagate_states(
        _run_automaton(
            table, codes[-_WARMUP_LENGTH:], np.zeros(len(is_continuation), np.int32)
        )[0]
    )
    end_states, phrase_counts = _run_automaton(table, codes, start_states)
    while len(
        mispredicted := np.flatnonzero(start_states != propagate_states(end_states))
    ):
        start_states = propagate_states(end_states)
        end_states[mispredicted], phrase_counts[mispredicted] = _run_automaton(
            table, codes[:, mispredicted], start_states[mispredicted]
        )
    return np.bincount(lanes.owners, phrase_counts, lanes.texts).astype(np.int64)


def count_unseen_bytes(edges: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Count the bytes in each text that do not occur in the sample."""
    is_unseen = np.ones(256, bool)
    is_unseen[edges[:, 1]] = is_unseen[_PADDING_BYTE] = False
    unseen_per_lane = np.count_nonzero(is_unseen[lanes.symbols], axis=0)
    return np.bincount(lanes.owners, unseen_per_lane, lanes.texts).astype(np.int64)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened transition table and its byte-to-column mapping.

    Each entry is the offset of the next state's row. Rows have an even length, which frees the
    lowest bit to flag that the byte starts a new phrase.
    """
    sources, symbols, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    unseen_column = len(alphabet)
    padding_column = len(alphabet) + 1
    byte_to_column = np.full(256, unseen_column, np.uint8)
    byte_to_column[alphabet], byte_to_column[_PADDING_BYTE] = (
        np.arange(len(alphabet)),
        padding_column,
    )
    width = (padding_column + 2) // 2 * 2

    default_row = np.ones(width, np.int32)
    from_root = sources == _ROOT_STATE
    default_row[byte_to_column[symbols[from_root]]] += targets[from_root] * width
    default_row[padding_column] = _ROOT_STATE
    table = np.tile(default_row, (targets.max(initial=_ROOT_STATE) + 1, 1))
    table[sources, byte_to_column[symbols]] = targets * width + from_root
    return table.ravel(), byte_to_column


def _run_automaton(
    table: np.ndarray, codes: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros(len(states), np.int32)
    for step_codes in codes:
        entries = table.take(states + step_codes)
        phrase_counts += entries & 1
        states = entries & ~1
    return states, phrase_counts
