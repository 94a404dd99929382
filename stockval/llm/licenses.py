"""Detect licenses in documents using patience alignment against templates.

Alignment runs only on candidate windows. For a short template, a candidate must contain enough
template words, including at least one of the longest, since no valid match can omit them all. For
a full license text, candidates are found by trigram voting on the start position. This prefilter is
vectorized over a batch of texts, so ordinary prose never reaches the word-level alignment.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockval.llm.alignment import Pair, patience_alignment
from stockval.llm.frames import compute_text_columns, clean_text
from stockval.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from stockval.llm.words import Words, byte_class, find_hashes, window_hashes

# Words contain only ASCII letters and digits, so typographic quotes and dashes are delimiters too.
_ALPHABET = byte_class(rb"[0-9A-Za-z]")

# Templates with at least this many words are located by trigram voting.
FULL_TEXT_WORDS = 200

# Matches a lowercased, single-line SPDX tag: identifiers, operators and optional parentheses.
_SPDX_IDENTIFIER = rb"[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?"
_SPDX_OPERATORS = (b"or", b"and", b"with")
_SPDX_TAG_PATTERN = re.compile(
    rb"spdx-license-identifier:[ \t(]*(%s(?:[ \t)]+(?:%s)[ \t(]+%s)*)"
    % (_SPDX_IDENTIFIER, b"|".join(_SPDX_OPERATORS), _SPDX_IDENTIFIER)
)
# Score of an SPDX tag, in matched words. Ranks above a one-line notice and below a file header.
_SPDX_TAG_SCORE = 12

_RESULT_SCHEMA = (
    "license string, coverage double,"
    " matches array<struct<license: string, coverage: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class _Match:
    """A license match spanning word positions ``first`` to ``last`` (inclusive) in a batch."""

    license: str
    coverage: float
    merit: int
    first: int
    last: int


class _Matcher:
    """Finds matches for a single tokenized and hashed template."""

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        parts = (template.text, template.essential, template.vetoes)
        text, required, excluded = (
            Words.split(pa.array([p]), _ALPHABET, lower=True) for p in parts
        )
        self._license = template.license
        self.words = text.hashes()
        self._essential, self._vetoes = (
            set(words.hashes().tolist()) for words in (required, excluded)
        )
        if not (size := len(self.words)) or not self._essential <= set(
            self.words.tolist()
        ):
            raise ValueError(
                f"a {template.license} template is empty or lacks an essential word"
            )
        self._needed = math.ceil(round(min_coverage * size, 6))
        self._span = math.floor(round(size / min_coverage, 6))
        # A match has every required word and, if it may omit n words, one of the n + 1 longest.
        longest = self.words[np.argsort(-text.lengths)[: size - self._needed + 1]]
        self._one_of_each = [*required.hashes()[:, None], longest]
        trigrams, positions, counts = np.unique(
            window_hashes(self.words, 3), True, return_counts=True
        )
        self.triples = trigrams[counts == 1]
        self._triple_places = positions[counts == 1]
        # Require half the trigrams expected to remain after the maximum number of random word edits.
        self.votes_needed = math.ceil(len(self.triples) * min_coverage**3 / 2)

    def whole_matches(
        self,
        word_range: range,
        hashes: np.ndarray,
        positions: np.ndarray,
        trigrams: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield full-text matches in one document, given its known ``trigrams`` at ``positions``."""
        hits, template_indices = find_hashes(trigrams, self.triples)
        starts = np.sort(positions[hits] - self._triple_places[template_indices])
        while len(starts):
            ends = np.searchsorted(
                starts, starts + self._span - len(self.words), side="right"
            )
            best = np.argmax(ends - np.arange(len(starts)))
            votes = starts[best : ends[best]]
            if len(votes) < self.votes_needed:
                return
            start = max(votes[0], word_range.start)
            end = votes[-1] + len(self.words)
            if pairs := self._align(hashes, start, min(end, word_range.stop)):
                yield self._match(pairs)
            starts = np.delete(starts, slice(best, ends[best]))

    def matches(
        self, words: Words, hashes: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield matches in a batch, given the positions of words that occur in any short template."""
        position = 0
        for start, end in zip(
            *self._windows(words, known_positions, hashes[known_positions])
        ):
            if start < position or not (pairs := self._align(hashes, start, end)):
                continue
            # The first passing window may truncate the match, so realign from the first matched word.
            if pairs[0][0] > start:
                pairs = max(pairs, self._align(hashes, pairs[0][0], end), key=len)
            position = pairs[-1][0] + 1
            yield self._match(pairs)

    def _match(self, pairs: list[Pair]) -> _Match:
        matched = len(pairs)
        first = pairs[0][0]
        last = pairs[-1][0]
        missing = len(self.words) - matched
        inserted = last - first + 1 - matched
        score = matched - missing - inserted
        return _Match(self._license, matched / len(self.words), score, first, last)

    def _windows(
        self, words: Words, known_positions: np.ndarray, known_hashes: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return candidate start positions and the end position of each candidate's document."""
        anchors = []
        for alternatives in self._one_of_each:
            anchors.append(known_positions[np.isin(known_hashes, alternatives)])
            if not len(anchors[-1]):
                return [], []
        hits = known_positions[np.isin(known_hashes, self.words)]
        min_ends = hits[self._needed - 1 :]
        starts = hits[: len(min_ends)][min_ends - hits[: len(min_ends)] < self._span]
        for positions in anchors:
            lo, hi = np.searchsorted(positions, [starts, starts + self._span])
            starts = starts[hi > lo]
        ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        return starts.tolist(), ends.tolist()

    def _align(self, hashes: np.ndarray, start: int, end: int) -> list[Pair]:
        """Align the template with the window at ``start``. Return an empty list if it fails to match."""
        window = hashes[start : min(end, start + self._span)].tolist()
        pairs = patience_alignment(window, self.words.tolist())
        if len(pairs) < self._needed or not self._essential <= {
            window[i] for i, _ in pairs
        }:
            return []
        if not self._vetoes.isdisjoint(window[pairs[0][0] : pairs[-1][0]]):
            return []
        return [(start + i, j) for i, j in pairs]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    min_coverage: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add its ``matches`` and the best match's ``license`` and ``coverage``.

    A match aligns at least ``min_coverage`` of a template's words, in order, within a window of at
    most the template length divided by ``min_coverage``. Case, punctuation and line breaks are
    ignored. ``start`` and ``end`` are UTF-8 byte offsets. When matches overlap, the one with the
    highest score (aligned words minus missing and inserted words) is kept. Ties are broken by
    earliest position, then by template order.

    Each identifier in an ``SPDX-License-Identifier`` expression is also reported verbatim as a match.

    Returns one row per input row without a shuffle; empty input gives empty output. A very long
    text needs about 20 times its size in memory. Rows with no match, including null or empty texts,
    get a null license, zero coverage and an empty list. Existing columns with the same names as the
    output columns are overwritten.
    """
    matchers = [_Matcher(template, min_coverage) for template in templates]
    short_matchers = [
        matcher for matcher in matchers if len(matcher.words) < FULL_TEXT_WORDS
    ]
    full_matchers = [
        matcher for matcher in matchers if len(matcher.words) >= FULL_TEXT_WORDS
    ]
    known_words = _union_hashes(m.words for m in short_matchers)
    known_trigrams = _union_hashes(m.triples for m in full_matchers)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        words = Words.split(texts, _ALPHABET, lower=True)
        hashes = words.hashes()
        known_positions = find_hashes(hashes, known_words)[0]
        matches_by_row = defaultdict(list)
        short_matches = (
            match
            for matcher in short_matchers
            for match in matcher.matches(words, hashes, known_positions)
        )
        full_matches = _find_full_text_matches(
            full_matchers, known_trigrams, words, hashes
        )
        for match in (*short_matches, *full_matches, *_find_spdx_matches(texts, words)):
            matches_by_row[
                np.searchsorted(words.offsets, match.first, side="right") - 1
            ].append(match)

        results = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            results[row] = [
                _match_to_dict(match, words, row)
                for match in _drop_overlapping_matches(matches)
            ]
        return {
            "license": [
                row_matches[0]["license"] if row_matches else None
                for row_matches in results
            ],
            "coverage": [
                row_matches[0]["coverage"] if row_matches else 0.0
                for row_matches in results
            ],
            "matches": [
                sorted(row_matches, key=lambda match: match["start"])
                for row_matches in results
            ],
        }

    return documents.withColumns(
        compute_text_columns(clean_text(text_column), _RESULT_SCHEMA, scan_batch)
    )


def _union_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))


def _find_full_text_matches(
    matchers: Sequence[_Matcher],
    known_trigrams: np.ndarray,
    words: Words,
    hashes: np.ndarray,
) -> Iterator[_Match]:
    trigrams = window_hashes(hashes, 3)
    positions = find_hashes(trigrams, known_trigrams)[0]
    bounds = np.searchsorted(positions, words.offsets)
    for matcher in matchers:
        for row in np.flatnonzero(np.diff(bounds) >= matcher.votes_needed):
            word_range = range(*words.offsets[row : row + 2])
            row_positions = positions[bounds[row] : bounds[row + 1]]
            yield from matcher.whole_matches(
                word_range, hashes, row_positions, trigrams[row_positions]
            )


def _find_spdx_matches(texts: pa.Array, words: Words) -> Iterator[_Match]:
    """Yield a match for each identifier in an SPDX tag."""
    tag_starts = [tag.start() for tag in re.finditer(b"spdx-", words.data)]
    for row in np.unique(
        np.searchsorted(words.text_starts, tag_starts, side="right") - 1
    ):
        text, (text_start, text_end) = (
            texts[row].as_py().encode(),
            words.text_starts[row : row + 2],
        )
        for tag in _SPDX_TAG_PATTERN.finditer(words.data, text_start, text_end):
            for token in re.compile(_SPDX_IDENTIFIER).finditer(
                words.data, *tag.span(1)
            ):
                if token[0] not in _SPDX_OPERATORS:
                    start, stop = np.searchsorted(words.starts, token.span())
                    license_id = text[
                        token.start() - text_start : token.end() - text_start
                    ].decode()
                    yield _Match(license_id, 1.0, _SPDX_TAG_SCORE, start, stop - 1)


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    """Yield matches by descending score, skipping any that overlap a match already yielded."""
    covered: set[int] = set()
    for match in sorted(matches, key=lambda match: (-match.merit, match.first)):
        positions = range(match.first, match.last + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            yield match


def _match_to_dict(match: _Match, words: Words, row: int) -> dict[str, object]:
    text_start = words.text_starts[row]
    return {
        "license": match.license,
        "coverage": match.coverage,
        "start": words.starts[match.first] - text_start,
        "end": words.starts[match.last] + words.lengths[match.last] - text_start,
    }
