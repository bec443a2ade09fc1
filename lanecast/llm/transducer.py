"""A minimal acyclic finite-state transducer (FST) mapping sorted terms to their ordinals.

Terms with a common prefix or suffix share states. Each arc outputs the number of terms skipped by
following it, so the outputs along a term's path sum to its lexicographic ordinal.
Construction follows the Daciuk, Mihov, Watson and Watson algorithm for sorted input.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from lanecast.llm.batches import SPACE, WordBatch

# Every term ends in a space, whose arc leads to the only accepting state.
_ACCEPT_STATE = 0


@dataclass(frozen=True)
class Transducer:
    """An FST stored as arcs sorted by key (256 * state + byte). The start state has the last id."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(cls, sorted_terms: Iterable[bytes]) -> Transducer:
        """Build from one or more distinct, byte-sorted terms, each ending in its only space."""
        state_ids: dict[tuple, int] = {(): _ACCEPT_STATE}
        suffix_counts, arcs = [1], []

        def register(transitions: list[tuple[int, int]]) -> int:
            """Return the id of the unique state with these transitions, creating it if needed."""
            state = state_ids.setdefault(tuple(transitions), len(state_ids))
            if state == len(suffix_counts):
                n_skipped = 0
                for byte, target in transitions:
                    arcs.append((256 * state + byte, target, n_skipped))
                    n_skipped += suffix_counts[target]
                suffix_counts.append(n_skipped)
            return state

        # States on the previous term's path may still gain arcs. All others are frozen and minimal.
        path: list[list[tuple[int, int]]] = [[]]
        prev_term = b""
        for term in [*sorted_terms, b""]:
            prefix_len = len(commonprefix([prev_term, term]))
            for byte in reversed(prev_term[prefix_len:]):
                state = register(path.pop())
                path[-1].append((byte, state))
            path += ([] for _ in term[prefix_len:])
            prev_term = term
        register(path[0])
        return cls(*np.array(arcs, np.int64).T.copy())

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        n_arcs = len(data) // 16
        targets_and_outputs = np.frombuffer(data, np.int32, offset=8 * n_arcs)
        return cls(
            np.frombuffer(data, np.int64, n_arcs),
            *targets_and_outputs.reshape(2, n_arcs),
        )

    def to_bytes(self) -> bytes:
        return (
            self.keys.tobytes()
            + np.array([self.targets, self.outputs], np.int32).tobytes()
        )

    @property
    def states(self) -> int:
        return int(self.keys[-1]) // 256 + 1

    def ordinals(self, words: WordBatch, indices: np.ndarray) -> np.ndarray:
        """Look up the words at `indices`, one vectorised step per byte. Unknown words map to -1."""
        data = np.frombuffer(words.data, np.uint8)
        ordinals = np.full(len(indices), -1)
        active = np.arange(len(indices))
        offsets = words.offsets[indices]
        states = np.full(len(indices), self.states - 1)
        sums = np.zeros(len(indices), np.int64)
        while len(active):
            symbols = data[offsets]
            lookup_keys = 256 * states.astype(np.int64) + symbols
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            sums += self.outputs[arcs]
            accepted = has_arc & (symbols == SPACE)
            ordinals[active[accepted]] = sums[accepted]
            remaining = np.flatnonzero(has_arc ^ accepted)
            active = active[remaining]
            offsets = offsets[remaining] + 1
            sums = sums[remaining]
            states = self.targets[arcs[remaining]]
        return ordinals
