"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side and in the same relative order serve as anchors. The
    gaps between anchors are aligned in the same way, since more words are unique within a gap.
    The common prefix and suffix of a gap are matched directly.
    """
    aligned: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        # The text may have extra words at either end, so only extend from an existing match.
        while (
            text_gap
            and template_gap
            and text_gap.start > 0
            and text[text_gap[0]] == template[template_gap[0]]
        ):
            aligned.append((text_gap[0], template_gap[0]))
            text_gap = text_gap[1:]
            template_gap = template_gap[1:]
        while (
            text_gap
            and template_gap
            and text_gap.stop < len(text)
            and text[text_gap[-1]] == template[template_gap[-1]]
        ):
            aligned.append((text_gap[-1], template_gap[-1]))
            text_gap = text_gap[:-1]
            template_gap = template_gap[:-1]
        if not (text_gap and template_gap):
            continue

        template_positions = _unique_word_positions(template, template_gap)
        text_positions = _unique_word_positions(text, text_gap).items()
        anchors = longest_increasing(
            [
                (i, template_positions[w])
                for w, i in text_positions
                if w in template_positions
            ]
        )
        if not anchors and text[text_gap[0]] == template[template_gap[0]]:
            anchors = [(text_gap[0], template_gap[0])]
        if anchors:
            aligned += anchors
            starts = [
                (text_gap.start, template_gap.start),
                *((i + 1, j + 1) for i, j in anchors),
            ]
            stops = [*anchors, (text_gap.stop, template_gap.stop)]
            gaps += [
                (range(i, k), range(j, m)) for (i, j), (k, m) in zip(starts, stops)
            ]
    return sorted(aligned)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, using patience sorting."""
    tail_indices: list[int] = []
    tail_values: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(tail_values, value)
        predecessors.append(tail_indices[pile - 1] if pile else -1)
        tail_indices[pile : pile + 1], tail_values[pile : pile + 1] = [index], [value]
    subsequence = []
    index = tail_indices[-1] if tail_indices else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once within ``positions`` to its position, in order."""
    word_positions: dict[Hashable, int] = {}
    for position in positions:
        word_positions[words[position]] = (
            -1 if words[position] in word_positions else position
        )
    return {
        word: position for word, position in word_positions.items() if position >= 0
    }
