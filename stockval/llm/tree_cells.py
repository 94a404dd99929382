"""Nearest-neighbour search within the cells of a ``PrefixForest``.

A task holds one cell in memory and streams its query probes through it. Queries that probe the
same row range are scored together in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from stockval.llm import ragged

# ``loss`` is the negated score, so an ascending sort orders hits nearest first, then by id.
HIT_LIST_TYPE = "array<struct<loss: double, vec_id: long>>"
HITS_SCHEMA = f"query long, cell long, seen long, more {HIT_LIST_TYPE}"

# Row ranges are expanded to leaf boundaries, with this many rows per leaf.
LEAF_ROWS = 16
_SCORES_PER_BATCH = 2**21


class Cell:
    """A contiguous range of rows from one tree, sorted by key."""

    def __init__(self, rows: pa.Table) -> None:
        self._keys = rows["low"].to_numpy()
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows)
        self._radius = np.linalg.norm(self._vectors, axis=1).max()
        self._repeats = len(self._ids) - len(np.unique(self._ids))

    def search(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` rows in each probe's key range that score at least its ``floor``."""
        low = probes["low"].to_numpy()
        high = probes["high"].to_numpy()
        margin = np.where(low == high, k, 0)
        row_starts = (
            np.maximum(np.searchsorted(self._keys, low) - margin, 0)
            // LEAF_ROWS
            * LEAF_ROWS
        )
        row_ends = (
            -((np.searchsorted(self._keys, high) + margin) // -LEAF_ROWS) * LEAF_ROWS
        )
        row_ends = np.minimum(row_ends, len(self._keys))

        queries = _to_matrix(probes)
        ids = probes["id"].to_numpy()
        min_scores = probes["floor"].to_numpy()
        batch_ids = (
            np.arange(len(probes)) * (row_ends - row_starts) // _SCORES_PER_BATCH
        )
        query_parts, row_parts = [], []
        for start, end in pairwise(
            ragged.find_run_offsets(row_starts, row_ends, batch_ids).tolist()
        ):
            batch = slice(start, end)
            row_range = slice(row_starts[start], row_ends[start])
            query_indices, row_indices = self._finalists(
                queries[batch], ids[batch], min_scores[batch], row_range, k
            )
            query_parts.append(start + query_indices)
            row_parts.append(row_range.start + row_indices)
        query_indices = np.concatenate(query_parts)
        row_indices = np.concatenate(row_parts)

        # Rescore with einsum for determinism: matrix product rounding varies with position.
        loss = -np.einsum(
            "ij,ij->i", queries[query_indices], self._vectors[row_indices]
        )
        offsets = np.searchsorted(query_indices, np.arange(len(probes) + 1))
        counts = np.minimum(np.diff(offsets), k + self._repeats)
        top_k = np.lexsort((self._ids[row_indices], loss, query_indices))[
            ragged.concat_ranges(offsets[:-1], counts)
        ]
        hits = pa.StructArray.from_arrays(
            [loss[top_k], self._ids[row_indices[top_k]]], ["loss", "vec_id"]
        )
        results = {
            "seen": row_ends - row_starts,
            "more": ragged.to_arrow(hits, ragged.lengths_to_offsets(counts)),
        }
        return pa.record_batch(
            {"query": probes["query"], "cell": probes["cell"], **results}
        )

    def _finalists(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        min_scores: np.ndarray,
        row_range: slice,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the top-k candidates, allowing for rounding error."""
        scores = queries @ self._vectors[row_range].T
        limit = k + self._repeats
        scores[ids[:, None] == self._ids[row_range]] = -np.inf
        if scores.shape[1] > limit:
            min_scores = np.maximum(
                min_scores, np.partition(scores, -limit, axis=1)[:, -limit]
            )
        scale = self._radius * np.linalg.norm(queries, axis=1)
        min_scores = (
            min_scores - 4 * queries.shape[1] * np.finfo(np.float64).eps * scale
        )
        return np.nonzero(scores >= np.nan_to_num(min_scores)[:, None])


def search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search batches sorted by cell and vector length, with indexed rows before their probes."""
    for _, runs in groupby(
        _runs(batches), lambda run: (run["cell"][0], len(run["vector"][0]))
    ):
        index_batches, cell = [], None
        for run in runs:
            if not run["query"][0].is_valid:
                index_batches.append(run)
            elif index_batches:
                cell = cell or Cell(pa.Table.from_batches(index_batches))
                yield cell.search(run, k)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["cell"], batch["vector"].value_lengths(), batch["query"].is_valid()
        offsets = ragged.find_run_offsets(
            *(key.to_numpy(zero_copy_only=False) for key in keys)
        )
        yield from (batch[start:end] for start, end in pairwise(offsets.tolist()))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        ragged.from_arrow(rows["vector"])[0].reshape(len(rows), -1).astype(np.float64)
    )
