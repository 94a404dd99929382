"""Vectorized byte-pair encoding (BPE) merges over a batch of symbol sequences.

The sequences are stored in one ragged array. In each iteration, every sequence merges all
occurrences of its lowest-ranked pair. Sequences with no mergeable pair leave the working set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stockval.llm import ragged
from stockval.llm.words import mix64

_NO_RANK = np.iinfo(np.int32).max
_NO_PAIR = -1


class MergeTable:
    """A vocabulary's BPE merge rules, given in rank order as ``(left, right, merged)`` token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        pairs, ranks = np.unique(self._pair(left, right), return_index=True)
        # Build a hash table with linear probing and a load factor of at most 0.5.
        self._bits = 1 + len(pairs).bit_length()
        order = np.argsort(self._home(pairs))
        indices = np.arange(len(pairs))
        slots = np.maximum.accumulate(self._home(pairs[order]) - indices) + indices
        self._pairs = np.full(2**self._bits + len(pairs), _NO_PAIR)
        self._ranks = np.full(len(self._pairs), _NO_RANK, np.int32)
        self._pairs[slots], self._ranks[slots] = pairs[order], ranks[order]

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the resulting symbols and offsets. Sequences must be non-empty."""
        output = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        ranks = self._rank(symbols, np.roll(symbols, -1))

        while len(lengths):
            bounds = ragged.lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            output[positions[finished]] = symbols[finished]

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            symbols[to_merge] = self._merged[ranks[to_merge]]
            ranks[to_merge] = -1
            is_active[to_merge + 1] = False
            lengths = ragged.sums(is_active, bounds, np.int32)[min_ranks != _NO_RANK]
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]

            merged = np.flatnonzero(ranks < 0)
            for left in (merged - 1, merged):
                ranks[left] = self._rank(
                    symbols[left], symbols.take(left + 1, mode="wrap")
                )

        output_positions = np.flatnonzero(output >= 0)
        return output[output_positions], np.searchsorted(output_positions, offsets)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (mix64(pairs.view(np.uint64)) >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        slots = self._home(pairs)
        pending = np.arange(len(pairs))
        while len(pending):
            stored_pairs = self._pairs[slots[pending]]
            pending = pending[
                (stored_pairs != pairs[pending]) & (stored_pairs != _NO_PAIR)
            ]
            slots[pending] += 1
        return self._ranks[slots]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. "aaaa"), starting from the left."""
    runs = ragged.find_run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[runs[:-1]], np.diff(runs))) % 2 == 0
    ]
