"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockval.llm import ragged

# Constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1, others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Character classes for tokenization. All non-ASCII characters are treated as letters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_RATIO + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def slice_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_counts)
    byte_offsets = 8 * ragged.concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[slice_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - byte_offsets, 8)]
    )
    tail_hashes = combine_hashes(byte_offsets.astype(np.uint64), tail_chunks)
    hashes[long_slices] += ragged.sums(
        tail_hashes, ragged.lengths_to_offsets(tail_counts)
    )
    return hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO


def find_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in the sorted ``known_hashes`` and return the matching indexes in each."""
    bits = min(24, 5 + len(known_hashes).bit_length())
    prefix_filter = np.zeros(2**bits, bool)
    shift = np.uint64(64 - bits)
    prefix_filter[known_hashes >> shift] = True
    candidates = np.flatnonzero(prefix_filter[(hashes >> shift).view(np.int64)])
    indexes = np.searchsorted(known_hashes, hashes[candidates])
    is_match = known_hashes.take(indexes, mode="clip") == hashes[candidates]
    return candidates[is_match], indexes[is_match]


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = ragged.lengths_to_offsets(pc.binary_length(binary).to_numpy())
    list_array = pa.LargeListArray.from_arrays([0, len(binary)], binary)
    return pc.binary_join(list_array, pa.scalar(b"", binary.type))[0].as_py(), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with each word stored as a slice of ``data``.

    Each text in ``data`` has a space on both sides and begins at its ``text_starts`` entry.
    ``offsets`` maps each text to its range of words.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b""])
        text_starts = 1 + ragged.lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            data.lower() if lower else data, text_starts, starts, lengths, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram of ``width`` words, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(
            self.offsets[:-1], counts
        ), ragged.lengths_to_offsets(counts)
