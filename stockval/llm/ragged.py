"""Ragged arrays: variable-length rows stored as flat values and row offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the given rows. Row indices may repeat."""
    lengths = np.diff(offsets)[rows]
    return values[concat_ranges(offsets[rows], lengths)], lengths_to_offsets(lengths)


def reduce_rows(
    operation: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each row with ``operation``, returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, dtype or values.dtype)
    result[nonempty_rows] = operation.reduceat(
        values, offsets[nonempty_rows], dtype=result.dtype
    )
    return result


def sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    return reduce_rows(np.add, values, offsets, dtype)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with their offsets and counts."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    return (
        sorted_values[run_offsets[:-1]],
        np.searchsorted(run_offsets, offsets),
        np.diff(run_offsets),
    )


def to_arrow(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    return to_arrow(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_arrow(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
