"""Filter and verify the candidate pairs of one ``prefix_join`` tile under several global orderings.

Every ordering puts the shingles unique to a set first, followed by its phrases in ascending
frequency class. Within a class, each ordering starts at a different point of the hash range and
wraps around. This minimises the overlap between the prefixes of one set.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from stockval.llm import ragged

# The low bits of a phrase id are a hash, and the high bits are its frequency class.
HASH_BITS = 57
LINK_SCHEMA = "a long, b long, similarity double"

_HASH_MASK = 2**HASH_BITS - 1


class _WeightedSets:
    """Sets of small integers, with a weight per element."""

    def __init__(
        self, values: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._values = values
        self._weights = weights
        self._offsets = offsets
        self._marks = np.zeros(values.max(initial=0) + 1, np.int64)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted overlap between set ``row`` and each of the ``candidates``."""
        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        candidate_values, offsets = ragged.take(self._values, self._offsets, candidates)
        self._marks[self._values[row_slice]] = self._weights[row_slice]
        overlap = ragged.sums(self._marks[candidate_values], offsets)
        self._marks[self._values[row_slice]] = 0
        return overlap


class Tile:
    """The sets of one tile, indexed by row number."""

    def __init__(self, rows: pa.Table, threshold: Fraction, orders: int) -> None:
        self._threshold = threshold
        self._sizes = rows["size"].to_numpy()
        phrases, offsets = ragged.from_arrow(rows["phrases"])
        weights, _ = ragged.from_arrow(rows["weights"])
        dense_ids = np.unique(phrases, return_inverse=True)[1]
        row_ids = ragged.owners(offsets)
        self._sets = _WeightedSets(dense_ids, weights, offsets)

        self._prefixes = []
        for order in range(1, orders):
            rotated_hashes = (
                (phrases & _HASH_MASK) + _HASH_MASK // orders * order
            ) & _HASH_MASK
            sort_indices = np.lexsort((phrases & ~_HASH_MASK | rotated_hashes, row_ids))
            cumulative_weights = ragged.lengths_to_offsets(weights[sort_indices])
            max_overlap = (
                cumulative_weights[offsets[1:]][row_ids] - cumulative_weights[:-1]
            )
            selected = np.flatnonzero(self._suffices(max_overlap, self._sizes[row_ids]))
            indices = sort_indices[selected]
            prefix_offsets = np.searchsorted(selected, offsets)
            self._prefixes.append(
                _WeightedSets(dense_ids[indices], weights[indices], prefix_offsets)
            )

        # The first ordering uses an inverted index of the buckets.
        buckets, self._entry_offsets = ragged.from_arrow(rows["buckets"])
        self._reaches, _ = ragged.from_arrow(rows["reaches"])
        self._entry_rows = ragged.owners(self._entry_offsets)
        self._by_bucket = np.argsort(buckets, kind="stable")
        self._bucket_starts = np.searchsorted(buckets[self._by_bucket], buckets)
        self._earlier_entries = np.argsort(self._by_bucket) - self._bucket_starts

    def met_before(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return earlier ``eligible`` sets that share a bucket and pass both overlap bounds."""
        if not eligible[:row].any():
            return np.empty(0, np.int64)
        row_entries = np.arange(*self._entry_offsets[row : row + 2])
        counts = self._earlier_entries[row_entries]
        postings = self._by_bucket[
            ragged.concat_ranges(self._bucket_starts[row_entries], counts)
        ]
        candidates = self._entry_rows[postings]
        max_overlap = np.minimum(
            self._reaches[postings], np.repeat(self._reaches[row_entries], counts)
        )
        viable = self._suffices(
            max_overlap, self._sizes[row] + self._sizes[candidates] - max_overlap
        )
        return np.flatnonzero(np.bincount(candidates[viable & eligible[candidates]]))

    def filtered(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose prefix overlaps this set's in every remaining ordering."""
        for prefixes in self._prefixes:
            if len(candidates):
                candidates = candidates[prefixes.overlaps(row, candidates) > 0]
        return candidates

    def verified(self, row: int, candidates: np.ndarray) -> list[tuple[int, float]]:
        """Return the ``candidates`` that meet the Jaccard threshold, with their similarity."""
        if not len(candidates):
            return []
        overlap = self._sets.overlaps(row, candidates)
        union = self._sizes[row] + self._sizes[candidates] - overlap
        is_match = self._suffices(overlap, union)
        return list(
            zip(candidates[is_match].tolist(), (overlap / union)[is_match].tolist())
        )

    def _suffices(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )


def find_tile_links(
    rows: pa.Table, threshold: Fraction, orders: int, connecting: bool
) -> pa.Table:
    """Find cross-component links between probe sets (``asks``) and indexed sets (``answers``).

    With ``connecting``, each link merges its components, so there are fewer links than sets.
    Candidates are checked in growing batches, since the first link may make the rest redundant.
    """
    rows = rows.sort_by("asks")
    tile = Tile(rows, threshold, orders)
    doc_ids = rows["doc_id"].to_pylist()
    is_indexed = rows["answers"].to_numpy()
    component = rows["component"].to_numpy().copy()
    links = []
    for row in np.flatnonzero(rows["asks"]).tolist():
        candidates = tile.met_before(row, is_indexed & (component != component[row]))
        batch_size = 16
        while len(candidates):
            for other, similarity in tile.verified(
                row, tile.filtered(row, candidates[:batch_size])
            ):
                if component[other] != component[row]:
                    a, b = sorted((doc_ids[row], doc_ids[other]))
                    links.append({"a": a, "b": b, "similarity": similarity})
                    if connecting:
                        component[component == component[row]] = component[other]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            candidates = candidates[component[candidates] != component[row]]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
    return pa.Table.from_pylist(links, schema)
