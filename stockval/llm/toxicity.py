"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each *link* in the chain is a sparse logistic regression for one category. Its features are the
terms in a text and the probabilities predicted by earlier links. Training uses out-of-fold
predictions for those probabilities, so their weights reflect how reliable they are on unseen text.

Term features are binary rather than frequencies, so a long text does not dilute a toxic term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import (
    iter_block_slices,
    column,
    compute_text_columns,
    select_documents,
    clean_text,
)
from stockval.llm.sampling import (
    MIN_ROWS_PER_LABEL,
    limit_deterministically,
    sample_balanced,
    bounded_sample,
    fit_on_executor,
)
from stockval.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    byte_class,
    find_hashes,
    slice_hashes,
)
from stockval.sources.scratch import temporary_stages

# Terms are words, word prefixes (stems) of these byte lengths, and runs of ASCII punctuation.
STEM_BYTES = (4, 6)
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")

_TRAINING_STEPS = 300
_UNKNOWN = -1


@dataclass(frozen=True)
class TermSets:
    """The distinct term hashes of each text, stored as a ragged array."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermSets:
        parts = [_terms(texts[block]) for block in iter_block_slices(texts)]
        terms = np.concatenate([np.empty(0, np.uint64), *(terms for terms, _ in parts)])
        sizes = [size for _, offsets in parts for size in np.diff(offsets)]
        return cls(terms, ragged.lengths_to_offsets(sizes))

    def rows(self, rows: np.ndarray) -> TermSets:
        return TermSets(*ragged.take(self.terms, self.offsets, rows))

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of each match in the sorted ``vocabulary``."""
        positions, term_indices = find_hashes(self.terms, vocabulary)
        return np.searchsorted(self.offsets, positions, side="right") - 1, term_indices


@dataclass(frozen=True)
class ChainClassifier:
    """The binary classifier for one category in the chain.

    ``weights`` has one entry per term, then one per earlier category, then the intercept.
    """

    terms: np.ndarray
    weights: np.ndarray

    def probabilities(self, sets: TermSets, earlier: np.ndarray) -> np.ndarray:
        return _DesignMatrix(sets, self.terms, earlier).probabilities(self.weights)


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[ChainClassifier, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        sets = TermSets.of(texts)
        predictions = np.empty((len(texts), 0))
        for link in self.links:
            predictions = np.column_stack(
                [predictions, link.probabilities(sets, predictions)]
            )
        return predictions


@temporary_stages()
def train_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 6_000,
    max_bytes: int = 32 * 2**20,
    label_rows: int = MIN_ROWS_PER_LABEL,
    folds: int = 3,
    penalty: float = 0.03,
) -> ClassifierChain:
    """Fit a chain on a sample of untruncated texts, limited to ``max_rows`` and ``max_bytes``.

    ``categories`` lists the 0/1 or boolean columns of ``labels`` in chain order. Sampling runs on
    the labels, so only sampled texts are shuffled. The sample is stratified: each label combination
    gets an equal share of both limits and is reweighted to its original frequency. Texts too large
    for that share are excluded. If there are too many combinations to give each ``label_rows``
    rows, only the most frequent are sampled. ``penalty`` is the L1 penalty on term weights.

    A null label excludes its row from that link only. Duplicate rows count once, and rows with a
    null id are ignored. A category with no labelled rows always gets probability 0.
    """
    label_columns = (column(name).cast("boolean").cast("int") for name in categories)
    label_array = F.array(
        *(F.coalesce(label, F.lit(_UNKNOWN)) for label in label_columns)
    )
    labelled_df = labels.select(
        column(id_column).cast("long").alias("doc_id"), label_array.alias("label")
    )
    labelled_df = labelled_df.filter(F.array_max("label") != _UNKNOWN)
    sampled_df = limit_deterministically(
        sample_balanced(labelled_df, "doc_id", max_rows, label_rows), max_rows
    )
    training_df = select_documents(documents, id_column, text_column).join(
        F.broadcast(sampled_df), "doc_id"
    )

    def fit(sample: pa.Table) -> dict:
        return dict(
            zip(
                categories,
                map(vars, _fit_chain(sample, len(categories), folds, penalty)),
            )
        )

    links = fit_on_executor(bounded_sample(training_df, max_rows, max_bytes), fit)
    return ClassifierChain(
        tuple(links), tuple(ChainClassifier(**link) for link in links.values())
    )


def _fit_chain(
    sample: pa.Table, length: int, folds: int, penalty: float
) -> list[ChainClassifier]:
    sets = TermSets.of(sample["text"].combine_chunks())
    sample_weights = sample["weight"].to_numpy()
    label_matrix = ragged.from_arrow(sample["label"])[0].reshape(-1, length)
    fold_ids = np.arange(sample.num_rows) % folds

    links, earlier = [], np.empty((sample.num_rows, 0))
    for targets in label_matrix.T:

        def fit(train_mask: np.ndarray | bool) -> ChainClassifier:
            rows = np.flatnonzero(train_mask & (targets != _UNKNOWN))
            return _fit_link(
                sets.rows(rows),
                earlier[rows],
                targets[rows],
                sample_weights[rows],
                penalty,
            )

        links.append(fit(True))
        if len(links) < length:
            out_of_fold = np.empty(sample.num_rows)
            for holdout_fold in range(folds):
                rows = np.flatnonzero(fold_ids == holdout_fold)
                out_of_fold[rows] = fit(fold_ids != holdout_fold).probabilities(
                    sets.rows(rows), earlier[rows]
                )
            earlier = np.column_stack([earlier, out_of_fold])
    return links


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``CATEGORY_score`` column per category with its probability given the full text.

    All rows are kept without a shuffle, and empty input produces empty output. Null or empty texts
    are scored like texts with no known terms. Very long texts need about twenty times their size in
    memory. Input columns with the same names are replaced.
    """
    fields = [f"p{index}" for index in range(len(chain.links))]
    scores = compute_text_columns(
        clean_text(text_column),
        ", ".join(f"{field} double" for field in fields),
        lambda texts: dict(zip(fields, chain.probabilities(texts).T)),
    )
    column_names = (f"{category}_score" for category in chain.categories)
    return documents.withColumns(dict(zip(column_names, scores.values())))


class _DesignMatrix:
    """Sparse feature matrix for a link: term indicators, earlier probabilities and an intercept."""

    def __init__(self, sets: TermSets, terms: np.ndarray, earlier: np.ndarray) -> None:
        self._rows, self._columns = sets.find(terms)
        self._terms = len(terms)
        self._dense = np.column_stack([earlier, np.ones(len(earlier))])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        logits = self._dense @ weights[self._terms :]
        logits += np.bincount(self._rows, weights[self._columns], len(logits))
        return (1 + np.tanh(logits / 2)) / 2

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        term_gradient = np.bincount(self._columns, errors[self._rows], self._terms)
        return np.concatenate([term_gradient, errors @ self._dense])


def _fit_link(
    sets: TermSets,
    earlier: np.ndarray,
    targets: np.ndarray,
    importance: np.ndarray,
    penalty: float,
) -> ChainClassifier:
    """Fit an elastic-net logistic regression on the selected terms using proximal AdaGrad."""
    terms = _telling_terms(sets, targets)
    weights = np.zeros(len(terms) + earlier.shape[1] + 1)
    if not len(targets):
        weights[-1] = -np.inf
        return ChainClassifier(terms, weights)

    importance = importance / importance.mean()
    weights[-1] = np.log((importance @ targets + 1) / (importance @ (1 - targets) + 1))
    design = _DesignMatrix(sets, terms, earlier)
    squared_gradients = np.ones_like(weights)
    for _ in range(_TRAINING_STEPS):
        gradient = design.gradient(
            (design.probabilities(weights) - targets) * importance
        )
        gradient[:-1] += penalty / 10 * weights[:-1]
        squared_gradients = 0.98 * squared_gradients + gradient**2
        learning_rate = 1 / np.sqrt(squared_gradients + 1)
        weights -= learning_rate * gradient
        threshold = (learning_rate * penalty)[: len(terms)]
        weights[: len(terms)] -= np.clip(weights[: len(terms)], -threshold, threshold)
    return ChainClassifier(terms, weights)


def _telling_terms(sets: TermSets, targets: np.ndarray) -> np.ndarray:
    """Return the sorted terms that a likelihood-ratio test associates with the positive class."""
    is_positive = np.repeat(targets == 1, np.diff(sets.offsets))
    terms, pos_counts = np.unique(sets.terms[is_positive], return_counts=True)
    neg_counts = np.bincount(
        find_hashes(sets.terms[~is_positive], terms)[1], minlength=len(terms)
    )
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    pos_rate = (pos_counts + base_rate) / (pos_counts + neg_counts + 1)
    log_ratio = pos_counts * np.log(pos_rate / base_rate) + neg_counts * np.log(
        (1 - pos_rate) / (1 - base_rate)
    )
    # Correct for multiple comparisons: with this many terms, some reach this score by chance.
    threshold = np.log1p(len(terms)) / 2
    return terms[(pos_rate > base_rate) & (log_ratio > threshold)]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, LETTERS_AND_DIGITS, lower=True)
    punctuation = Words.split(texts, _PUNCTUATION)
    term_groups = [
        (words.hashes(), words.offsets),
        (punctuation.hashes(), punctuation.offsets),
    ]
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > length)
        stems = slice_hashes(
            words.data, words.starts[word_indices], np.full(len(word_indices), length)
        )
        term_groups.append((stems, np.searchsorted(word_indices, words.offsets)))

    offsets = sum(group_offsets for _, group_offsets in term_groups)
    terms = np.empty(offsets[-1], np.uint64)
    starts = offsets[:-1]
    for hashes, group_offsets in term_groups:
        terms[ragged.concat_ranges(starts, np.diff(group_offsets))] = hashes
        starts = starts + np.diff(group_offsets)
    return ragged.distinct(terms, offsets)[:2]
