"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import compute_text_columns
from stockval.llm.words import Words, mix64, window_hashes


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so it can be applied in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator()


def with_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, its set of 64-bit shingle hashes."""

    def compute_shingles(texts: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = shingle_sets(texts, width)
        return {"shingles": ragged.to_arrow(shingles.view(np.int64), offsets)}

    new_columns = compute_text_columns(
        F.col("text"), "shingles array<long>", compute_shingles
    )
    return documents.withColumns(new_columns).drop("text")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their offsets."""
    words = Words.split(texts, lower=True)
    # Zero-pad between texts so that a text shorter than ``width`` still yields one shingle.
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(words.offsets[-1] + len(texts) * (width - 1), np.uint64)
    padded[ragged.concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = window_hashes(padded, width)[ragged.concat_ranges(starts, counts)]
    distinct, offsets, _ = ragged.distinct(shingles, ragged.lengths_to_offsets(counts))
    return distinct, offsets


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Compute a 128-bit digest of each set, used to detect identical sets."""
    halves = [ragged.sums(values, offsets) for values in (shingles, mix64(shingles))]
    return ragged.matrix_to_arrow(np.column_stack(halves).view(np.int64))
