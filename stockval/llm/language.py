"""Language identification with averaged embeddings of hashed subwords (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' byte n-grams, and a linear softmax
classifier predicts the language. Part of the training sample is held out to calibrate the
probabilities, giving shorter texts lower confidence, and to choose the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.llm import ragged
from stockval.llm.frames import (
    iter_block_slices,
    column,
    compute_text_columns,
    clean_text,
)
from stockval.llm.sampling import (
    MIN_ROWS_PER_LABEL,
    sample_balanced,
    bounded_sample,
    fit_on_executor,
)
from stockval.llm.words import LETTERS, Words
from stockval.sources.scratch import temporary_stages

UNDETERMINED = "und"

SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 18
# Hold out every Nth sampled row of each language for calibration.
CALIBRATION_STRIDE = 5
# Predictions below this probability are always rejected, regardless of calibration.
MIN_SCORE = 0.5

_CHUNK_BYTES = 2**16
_ANY_LETTER = r"\pL"
_LETTERS_OR_SPACE = bytes(value if LETTERS[value] else 0x20 for value in range(256))
# The prime nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Weights and calibration parameters of a trained language classifier.

    ``embeddings`` has one column per hash bucket, and ``output`` has one row of weights per
    language. Embeddings are projected onto the subspace spanned by the softmax weights, so their
    dimension is at most the number of languages. The logits of a text with ``n`` subwords are
    scaled by ``sharpness * n / (n + half_trust)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 16.0
    reject_below: float = MIN_SCORE

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        totals = np.zeros((len(self.embeddings), len(texts)))
        n_subwords = np.zeros((len(texts), 1))
        for buckets, offsets in _iter_subword_buckets(texts):
            totals += [
                ragged.sums(weights[buckets], offsets) for weights in self.embeddings
            ]
            n_subwords[:, 0] += np.diff(offsets)
        return (
            np.einsum("dt,ld->tl", totals, self.output) / np.maximum(n_subwords, 1),
            n_subwords,
        )

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * n_subwords / (n_subwords + self.half_trust)
        )


@temporary_stages()
def train_language_model(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 5_000,
    max_bytes: int = 32 * 2**20,
    label_rows: int = MIN_ROWS_PER_LABEL,
    dimensions: int = 16,
    epochs: int = 5,
    learning_rate: float = 0.5,
    precision: float = 0.98,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample of whole texts, capped at ``max_rows`` and ``max_bytes``.

    Both limits are split evenly across languages, and texts that exceed their language's byte quota
    are not sampled. If there are too many labels to allow ``label_rows`` rows each, only the most
    frequent labels are used.

    The rejection threshold is the lowest score at which accepted calibration predictions reach the
    target ``precision``. Rows with a null label or no letters are dropped, and duplicate rows count
    once. If no valid rows remain, the model has no languages.
    """
    examples = labelled.select(
        clean_text(text_column).alias("text"),
        column(label_column).cast("string").alias("label"),
    )
    is_valid = F.col("label").isNotNull() & F.col("text").rlike(_ANY_LETTER)
    balanced_sample = sample_balanced(
        examples.filter(is_valid), "text", max_rows, label_rows
    )
    sample = bounded_sample(balanced_sample, max_rows, max_bytes)

    def fit(table: pa.Table) -> dict:
        return vars(_fit(table, dimensions, epochs, learning_rate, precision, seed))

    return LanguageModel(**fit_on_executor(sample, fit))


def _fit(
    sample: pa.Table,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    precision: float,
    seed: int,
) -> LanguageModel:
    texts = sample["text"]
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)

    holdout_mask = np.zeros(len(targets), bool)
    for language_idx in range(len(languages)):
        row_indices = np.flatnonzero(targets == language_idx)
        holdout_mask[row_indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
    rng = np.random.default_rng(seed)
    output = rng.normal(0, dimensions**-0.5, (len(languages), dimensions)).astype(
        np.float32
    )
    bags = [
        bag
        for bag, is_holdout in zip(_iter_bucket_counts(texts), holdout_mask)
        if not is_holdout
    ]
    embeddings, output = _train_sgd(
        bags, targets[~holdout_mask], output, epochs, learning_rate, rng
    )
    rotated_output, projection = np.linalg.qr(output)
    model = LanguageModel(tuple(languages), projection @ embeddings.T, rotated_output)
    if not holdout_mask.any():
        return model
    return _calibrate(
        model, texts.filter(holdout_mask), targets[holdout_mask], precision
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    All rows are preserved without a shuffle, and empty input yields empty output. Long texts are
    processed in full, one chunk at a time. Texts that are null or contain no letters are labelled
    ``und`` with score 0 and rejected, as are all texts if the model has no languages. Ties are
    broken alphabetically by language. Existing columns with these three names are overwritten.
    """

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _ANY_LETTER))
            probs = model.probabilities(*model.logits(texts))[valid_indices]
            predictions[valid_indices] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1)
        return {
            "lang_pred": predictions,
            "score": scores,
            "rejected": scores < model.reject_below,
        }

    schema = "lang_pred string, score double, rejected boolean"
    return documents.withColumns(
        compute_text_columns(clean_text(text_column), schema, predict)
    )


def _iter_subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets for the byte n-grams of space-padded words, with per-text offsets.

    Results are yielded in chunks because the buckets take many times more memory than the text.
    """
    words = Words.split(texts, LETTERS, lower=True)
    max_ngram = max(SUBWORD_BYTES)
    data = words.data.translate(_LETTERS_OR_SPACE) + b" " * max_ngram
    for start in range(0, len(words.data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + max_ngram]
        size, is_letter = len(chunk) - max_ngram, np.frombuffer(chunk, np.uint8) != 0x20
        byte_windows = np.ndarray(size, "<u4", chunk, strides=(1,))

        buckets = np.empty((size, len(SUBWORD_BYTES)), np.uint32)
        within_word = np.empty(buckets.shape, bool)
        for i, length in enumerate(SUBWORD_BYTES):
            hashed = (byte_windows & np.uint32(256**length - 1)) * _HASH_MULTIPLIER
            buckets[:, i] = ((hashed ^ (hashed >> 15)) * _HASH_MULTIPLIER) >> (
                32 - BUCKET_BITS
            )
            interior_masks = [
                is_letter[shift : size + shift] for shift in range(1, length - 1)
            ]
            overlaps_word = is_letter[:size] | is_letter[1 : size + 1]
            within_word[:, i] = np.logical_and.reduce([overlaps_word, *interior_masks])
        indices = np.flatnonzero(within_word)
        offsets = np.searchsorted(
            indices, (words.text_starts - 1 - start) * len(SUBWORD_BYTES)
        )
        yield buckets.ravel()[indices].astype(np.int64), offsets


def _iter_bucket_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their counts, using the smallest dtypes that fit."""
    for block in iter_block_slices(texts, _CHUNK_BYTES):
        bucket_chunks, offsets = zip(*_iter_subword_buckets(texts[block]))
        buckets, offsets, counts = ragged.distinct(
            np.concatenate(bucket_chunks), sum(offsets)
        )
        for start, end in pairwise(offsets):
            count_dtype = np.min_scalar_type(counts[start:end].max())
            yield buckets[start:end].astype(np.int32), counts[start:end].astype(
                count_dtype
            )


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    output: np.ndarray,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights by stochastic gradient descent on cross-entropy loss."""
    embeddings = np.zeros((2**BUCKET_BITS, output.shape[1]), np.float32)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(epochs)]
    )
    for step, row_idx in enumerate(shuffled_indices):
        lr = learning_rate * (1 - step / len(shuffled_indices))
        buckets, counts = bags[row_idx]
        freqs = counts / counts.sum(dtype=np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(output @ mean)
        error[targets[row_idx]] -= 1
        # Normalise both updates so that the change in logits does not depend on text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), error @ output
        )
        output = output - np.outer(error, mean * (lr / (1 + mean @ mean)))
    return embeddings, output


def _calibrate(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray, precision: float
) -> LanguageModel:
    block_results = [model.logits(texts[block]) for block in iter_block_slices(texts)]
    logits, n_subwords = (np.concatenate(arrays) for arrays in zip(*block_results))
    # As in Platt scaling, label smoothing prevents overconfidence on a perfectly classified sample.
    epsilon = 1 / (len(targets) + 2)
    soft_targets = np.eye(len(model.languages))[targets] * (
        1 - epsilon
    ) + epsilon / len(model.languages)

    def compute_loss(candidate: LanguageModel) -> float:
        return -(
            soft_targets * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        ).sum()

    param_grid = product(np.geomspace(1 / 8, 8, 19), np.geomspace(1, 1024, 11))
    model = min(
        (replace(model, sharpness=s, half_trust=h) for s, h in param_grid),
        key=compute_loss,
    )

    probs = model.probabilities(logits, n_subwords)
    scores = probs.max(axis=1)
    is_correct = probs.argmax(axis=1) == targets
    thresholds = (MIN_SCORE, *np.sort(scores[scores > MIN_SCORE]))
    valid_thresholds = (
        t
        for t in thresholds
        if is_correct[scores >= t].sum() >= precision * (scores >= t).sum()
    )
    return replace(
        model,
        reject_below=min(next(valid_thresholds, precision), max(precision, MIN_SCORE)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
