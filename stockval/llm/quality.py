"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few variance-stabilised statistics of the whole text. Good text
clusters tightly while poor text deviates in many directions, so a linear decision boundary cannot
separate them. Class moments are aggregated over all labelled rows, not a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockval.llm import ragged
from stockval.llm.frames import column, compute_text_columns, clean_text
from stockval.llm.words import Words, byte_class, combine_hashes

# Byte classes whose proportions in a text are used as features.
_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "stops": byte_class(rb"[.,;:?]"),
    "symbols": byte_class(rb"[!#$%&*+<=>\\^`{|}~]"),
    "line_breaks": byte_class(rb"\n"),
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
)

# Smoothing terms added to the denominator to avoid extreme ratios for very short texts.
_CUSHION_WORDS, _CUSHION_BYTES = 4, 24
# Keeps the covariance matrix invertible when a statistic is constant.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A prior-weighted class density. ``whitener`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant. The whitened norm is the Mahalanobis distance."""
        whitened = np.einsum("ij,kj->ik", points - self.mean, self.whitener)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add or replace ``statistics``, the transformed ``STATISTICS``. Null text counts as empty."""

    def compute_statistics(texts: pa.Array) -> dict[str, pa.Array]:
        return {"statistics": ragged.matrix_to_arrow(text_statistics(texts))}

    new_columns = compute_text_columns(
        clean_text(text_column), "statistics array<double>", compute_statistics
    )
    return documents.withColumns(new_columns)


def train_quality_model(
    labelled: DataFrame,
    *,
    label_column: str = "quality",
    pooling: float = 0.2,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model to all rows of ``with_statistics`` that are labelled 0 (poor) or 1 (good).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and towards its
    own diagonal by ``shrinkage``; both are stronger for small classes. Other labels, such as null,
    are ignored. If a class has no rows, every score is the smoothed proportion of good rows, or 0.5
    if both classes are empty.
    """
    num_features = len(STATISTICS)
    moments = _class_moments(labelled, label_column)
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(num_features), np.eye(num_features), p)
                for p in priors
            )
        )

    means = moments[:, 0, 1:] / class_counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum(
        "c,ci,cj->cij", class_counts, means, means
    )
    pooled = scatters.sum(axis=0) / class_counts.sum()

    def fit_gaussian(label: int) -> Gaussian:
        size_factor = class_counts[label] / (class_counts[label] + num_features)
        class_weight = (1 - pooling) * size_factor
        full_weight = (1 - shrinkage) * size_factor
        blended = (
            class_weight * scatters[label] / class_counts[label]
            + (1 - class_weight) * pooled
        )
        covariance = full_weight * blended + np.diag(
            (1 - full_weight) * np.diag(blended) + _MIN_VARIANCE
        )
        return Gaussian.of(means[label], covariance, priors[label])

    return QualityModel(fit_gaussian(0), fit_gaussian(1))


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the whole text is of good quality.

    Preserves every row and needs no shuffle; empty input gives empty output. Null text is scored
    as empty text, whose statistics are all 0. A very long text needs about twenty times its size
    in memory.
    """

    def compute_scores(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": model.scores(text_statistics(texts))}

    return documents.withColumns(
        compute_text_columns(clean_text(text_column), "score double", compute_scores)
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's ``STATISTICS``: log-transformed sizes and arcsine-square-root ratios."""
    words = Words.split(texts)
    word_counts = words.counts
    byte_counts = np.diff(words.text_starts)
    hashes = words.hashes()
    _, vocab_offsets, frequencies = ragged.distinct(hashes, words.offsets)
    bigram_starts, bigram_offsets = words.windows(2)
    bigrams = combine_hashes(hashes[bigram_starts], hashes[bigram_starts + 1])
    distinct_bigram_counts = np.diff(ragged.distinct(bigrams, bigram_offsets)[1])

    def count_bytes(table: bytes) -> np.ndarray:
        positions = np.flatnonzero(np.frombuffer(words.data.translate(table), bool))
        return np.diff(np.searchsorted(positions, words.text_starts))

    def arcsine_ratio(
        count: np.ndarray, total: np.ndarray, smoothing: int
    ) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + smoothing)))

    word_feature_counts = (
        ragged.sums(words.lengths <= 3, words.offsets, np.int64),
        word_counts - np.diff(vocab_offsets),
        ragged.reduce_rows(np.maximum, frequencies - 1, vocab_offsets),
        np.diff(bigram_offsets) - distinct_bigram_counts,
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(
                ragged.sums(words.lengths, words.offsets) / np.maximum(word_counts, 1)
            ),
            *(
                arcsine_ratio(count_bytes(table), byte_counts, _CUSHION_BYTES)
                for table in _BYTE_CLASSES.values()
            ),
            *(
                arcsine_ratio(count, word_counts, _CUSHION_WORDS)
                for count in word_feature_counts
            ),
        ]
    )


def _class_moments(labelled: DataFrame, label_column: str) -> np.ndarray:
    """Sum the outer products of ``(1, *statistics)`` for each class."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(moments)
        for batch in batches:
            statistics = ragged.from_arrow(batch["statistics"])[0].reshape(
                batch.num_rows, -1
            )
            points = np.column_stack([np.ones(batch.num_rows), statistics])
            for label in (0, 1):
                class_points = points[batch["label"].to_numpy() == label]
                sums[label] += class_points.T @ class_points
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    rows = labelled.select(
        "statistics", column(label_column).cast("int").alias("label")
    )
    partial_sums = rows.filter("label IN (0, 1)").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return moments
