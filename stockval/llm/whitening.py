"""PCA whitening of embeddings using shifted CholeskyQR (Fukaya et al., 2020).

The centred vectors form a tall matrix ``A``. An eigendecomposition of its Gram matrix would give
the components in one pass, but squaring ``A`` loses every direction whose singular value is below
1e-8 of the largest. Instead, ``A = QR`` is computed without materializing ``Q``:

1. Each pass over the data solves every block of rows against the triangular factors found so far,
   and accumulates the Gram matrix of the result.
2. The Cholesky factor of that Gram matrix is the next factor. A small diagonal shift ensures the
   factorization succeeds however ill-conditioned the rows still are.
3. Once the result is nearly orthonormal, the product of all factors is ``R``, which has the same
   singular values and right singular vectors as ``A``.

Vectors are never shuffled. Each task emits one square matrix, and Spark sums them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import column

# Larger entries are treated as infinite, since their sums of squares would overflow.
MAX_ENTRY = 1e140
# Each pass improves conditioning by about six digits. Only rounding noise remains after this many.
MAX_PASSES = 4
# A task's output matrix can be larger than an input file, so each task reads many files.
TASKS_PER_CORE = 4

_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors with per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the population covariance, ordered by
    descending eigenvalue in ``variances``. Its sign is chosen so its largest entry is positive.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            (rows - self.sums / self.count)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and finite. May evaluate to null instead of false."""
    entries = vector.cast("array<double>")
    return (F.size(entries) > 0) & F.forall(
        entries, lambda entry: F.abs(entry) <= MAX_ENTRY
    )


def fit_whitening(
    embeddings: DataFrame,
    *,
    components: int | None = None,
    vector_column: str = "embedding",
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) on the valid vectors.

    Vectors that are null, empty or contain a null or non-finite entry are skipped. Of the rest,
    only those of the most common length are used, with ties going to the greater length. Duplicate
    rows are all counted. Zero-variance directions are dropped, so a single vector or empty input
    yields no components. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Other columns are ignored.

    The vectors are scanned four times, or up to six if they are ill-conditioned.
    """
    vectors_df = _vectors(embeddings, vector_column)
    by_dim = vectors_df.filter(is_valid_vector(F.col("vector"))).groupBy(
        F.size("vector").alias("length")
    )
    count, dim = by_dim.count().selectExpr("max(struct(count, length))").first()[0] or (
        0,
        0,
    )
    if not count:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)

    sums = _sum_over_blocks(vectors_df, dim, lambda rows: rows.sum(axis=0))
    mean = sums / count
    _, singular_values, directions = np.linalg.svd(_triangular_factor(vectors_df, mean))
    stddevs = singular_values / np.sqrt(count)
    tolerance = dim * _EPSILON * np.hypot(stddevs[0], np.linalg.norm(mean))
    selected = np.flatnonzero(stddevs > tolerance)[:components]
    signs = np.sign(directions[selected, np.abs(directions[selected]).argmax(axis=1)])
    return WhiteningModel(
        count,
        sums,
        directions[selected] * signs[:, None],
        stddevs[selected] ** 2,
        stddevs @ stddevs,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto the components, at unit variance.

    All rows are kept without a shuffle. The result is null if a vector is invalid or its length
    does not match the model. An existing ``whitened`` column is replaced.
    """

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        is_valid, rows = _extract_valid_vectors(vectors, len(model.sums))
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return ragged.matrix_to_arrow(model.apply(rows)).take(indices)

    return embeddings.withColumn(
        "whitened", whiten_udf(column(vector_column).cast("array<double>"))
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, *, vector_column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training vectors, and drift on other data. Returns 0 if
    there is nothing to compare.
    """

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(rows)), model.apply(rows)])
        return augmented.T @ augmented

    sums = _sum_over_blocks(
        _vectors(embeddings, vector_column), len(model.sums), compute_moments
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _triangular_factor(vectors_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute ``R`` in the QR decomposition of the centred vectors."""
    factors, identity = [], np.eye(len(mean))

    def compute_gram(rows: np.ndarray) -> np.ndarray:
        solved = reduce(_divided, factors, rows - mean)
        return solved.T @ solved

    for _ in range(MAX_PASSES):
        gram = _sum_over_blocks(vectors_df, len(mean), compute_gram)
        if not gram.any():
            return gram
        if factors and np.linalg.norm(gram - identity) < 0.5:
            factors.append(np.linalg.cholesky(gram).T)
            break
        factors.append(_shifted_cholesky(gram))
    return reduce(np.matmul, reversed(factors))


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor, using a near-minimal shift to absorb rounding error.

    The worst-case safe shift grows with the row count. With billions of rows, it would be so large
    that a pass would barely improve conditioning.
    """
    shift = max(len(gram) * _EPSILON * np.trace(gram), np.finfo(np.float64).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def _divided(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve the triangular system ``X @ upper = rows`` by recursive block substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = _divided(rows[:, :half], upper[:half, :half])
    right = _divided(rows[:, half:] - left @ upper[:half, half:], upper[half:, half:])
    return np.hstack([left, right])


def _sum_over_blocks(
    vectors_df: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of valid vectors of length ``dim``."""
    shape = block_fn(np.empty((0, dim))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += block_fn(_extract_valid_vectors(batch["vector"], dim)[1])
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum.flat[indices]})

    num_partitions = (
        TASKS_PER_CORE * vectors_df.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums_df = vectors_df.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _vectors(embeddings: DataFrame, vector_column: str) -> DataFrame:
    return embeddings.select(
        column(vector_column).cast("array<double>").alias("vector")
    )


def _extract_valid_vectors(
    vectors: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of length ``dim``, and those vectors as matrix rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    is_valid = (lengths == dim) & (lengths > 0)
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    rows = entries.reshape(is_valid.sum(), dim)
    is_finite = (np.abs(rows) <= MAX_ENTRY).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, rows[is_finite]
