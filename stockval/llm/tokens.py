"""Byte-level BPE token counting that matches the ``tokenizers`` library.

Each block of texts is split into *chunks* at boundaries that no token can span. Only distinct
chunks are pre-tokenized and merged (see ``merging``). A text's count is the sum over its chunks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockval.llm import ragged
from stockval.llm.frames import compute_text_columns, clean_text
from stockval.llm.merging import MergeTable
from stockval.llm.words import byte_class, utf8_bytes

# Larger blocks have a higher proportion of duplicate chunks.
TOKEN_BLOCK_BYTES = 8 * 2**20

# The built-in split pattern of the library's ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Excludes U+0130, which lowercases to two characters.
_LATIN_WORD = r"^ [!-~\x{A1}-\x{12F}\x{131}-\x{24F}]+$"
_WHITESPACE = byte_class(rb"[\x20\x09-\x0D]")
# Bytes that never start a whitespace character in UTF-8.
_VISIBLE_START = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: chunk indices per text, and token ids per distinct chunk."""

    chunks: np.ndarray
    text_offsets: np.ndarray
    chunk_ids: np.ndarray
    chunk_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return ragged.sums(np.diff(self.chunk_offsets)[self.chunks], self.text_offsets)

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        ids, offsets = ragged.take(self.chunk_ids, self.chunk_offsets, self.chunks)
        return ids, offsets[self.text_offsets]


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file, read only on the driver.

    Two configurations are supported: ByteLevel with its built-in pattern, and a Split pattern that
    keeps all non-whitespace text followed by ByteLevel. Any other raises ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        self._pattern = regex.compile(_get_split_pattern(config))
        self._lower = {"type": "Lowercase"} in _get_component_steps(
            config["normalizer"], "normalizers"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in _byte_level_alphabet()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in _byte_level_alphabet()]
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Tokenize ``texts``. Special tokens in the input are recognized, but none are added."""
        data, offsets = utf8_bytes(texts)
        boundaries = self._chunk_offsets(data, offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()

        pre_tokens, indices, chunk_offsets = self._split_chunks(chunks.dictionary)
        ids, id_offsets = ragged.take(
            *self._merges.merge(*self._symbols(pre_tokens)), indices
        )
        return EncodedTexts(
            chunks.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
            ids,
            id_offsets[chunk_offsets],
        )

    def _chunk_offsets(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Split between texts and before the last whitespace ahead of visible, non-special text."""
        visible_table = bytearray(_VISIBLE_START)
        for token in self._special:
            visible_table[token.encode()[0]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = np.frombuffer(data.translate(_WHITESPACE), bool)
        is_boundary[:-2] = (
            is_space[:-1] & np.frombuffer(data.translate(visible_table), bool)[1:]
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _split_chunks(
        self, chunks: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens and a ragged array of pre-token indices per chunk.

        Most chunks are a space followed by a Latin word. These are concatenated and split in one
        pass, and the pre-tokens are mapped back to their chunks by counting non-space bytes.
        """
        is_word = pc.match_substring_regex(chunks, _LATIN_WORD)
        for token in self._special:
            is_word = pc.and_not(is_word, pc.match_substring(chunks, token))
        words = chunks.filter(is_word)
        words = pc.utf8_lower(words) if self._lower else words
        word_pre_tokens = pa.array(
            self._pattern.findall(utf8_bytes(words)[0].decode()), chunks.type
        )
        counts_per_word = np.diff(
            np.searchsorted(_visible_offsets(word_pre_tokens), _visible_offsets(words))
        )

        other_splits = list(
            map(self._pre_tokens, chunks.filter(pc.invert(is_word)).to_pylist())
        )
        counts = np.concatenate(
            [counts_per_word, np.fromiter(map(len, other_splits), np.int64)]
        )
        other_pre_tokens = pa.array(
            list(chain.from_iterable(other_splits)), chunks.type
        )
        encoded = pa.concat_arrays(
            [word_pre_tokens, other_pre_tokens]
        ).dictionary_encode()
        words_first_order = pc.array_sort_indices(
            is_word, order="descending"
        ).to_numpy()
        ragged_indices = encoded.indices.to_numpy(), ragged.lengths_to_offsets(counts)
        return encoded.dictionary, *ragged.take(
            *ragged_indices, np.argsort(words_first_order)
        )

    def _pre_tokens(self, chunk: str) -> list[str]:
        parts = self._any_special.split(chunk)
        pre_tokens = self._split(parts[0])
        for special_token, following_text in zip(parts[1::2], parts[2::2]):
            pre_tokens += [special_token, *self._split(following_text)]
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize, using the library for non-Latin text, where Unicode versions differ."""
        if max(text, default="") < "\u0250":
            return self._pattern.findall(text.lower() if self._lower else text)
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BPE sequences: one symbol per byte, or one per special token."""
        data, offsets = utf8_bytes(pre_tokens)
        byte_values = np.frombuffer(data, np.uint8)
        last_positions = offsets[1:] - 1
        symbols = self._byte_ids[byte_values]
        lengths = np.diff(offsets)
        symbols[last_positions] = self._last_byte_ids[byte_values[last_positions]]
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._special), pre_tokens.type)
        )
        if special_indices.null_count == len(special_indices):
            return symbols, offsets
        special_rows = np.flatnonzero(special_indices.is_valid())
        symbols[offsets[special_rows]] = np.take(
            list(self._special.values()), special_indices.drop_null()
        )
        lengths[special_rows] = 1
        return symbols[
            ragged.concat_ranges(offsets[:-1], lengths)
        ], ragged.lengths_to_offsets(lengths)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without a shuffle.

    All rows are kept, including duplicates, and empty input produces empty output. Null or empty
    texts have 0 tokens. Very long texts are encoded in full and need about twenty times their size
    in memory. An existing ``n_tokens`` column is replaced.
    """

    def count_block_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": vocabulary.encode(texts).counts()}

    text = clean_text(text_column)
    return documents.withColumns(
        compute_text_columns(
            text, "n_tokens long", count_block_tokens, TOKEN_BLOCK_BYTES
        )
    )


def _visible_offsets(strings: pa.Array) -> np.ndarray:
    return ragged.lengths_to_offsets(
        pc.binary_length(pc.ascii_ltrim(strings, " ")).to_numpy()
    )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_split_pattern(config: dict) -> str:
    """Return the pre-tokenization regex, or raise ``ValueError`` if ``config`` is unsupported."""
    model = config["model"]
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(normalizers),
    )
    is_standard_bpe = (
        "merges" in model
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
    match (
        _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        if is_standard_bpe
        else None
    ):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            if not normalizers:
                return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            drops_spaces = (
                "".join(regex.findall(pattern, " a  Bé 12 \n.-' ")) == "aBé12.-'"
            )
            if drops_spaces and all(
                step in _SUPPORTED_NORMALIZERS for step in normalizers
            ):
                return pattern
    raise ValueError("not a byte-level BPE tokenizer in one of the supported layouts")
