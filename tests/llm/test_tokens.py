from __future__ import annotations

import json
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockval.llm import jobs
from stockval.llm.merging import MergeTable
from stockval.llm.tokens import Vocabulary, count_tokens
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, table

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301",
    *[
        "  ",
        " ",
        "the",
        "The",
        "aaaa",
        "a",
        "'s",
        "'LL",
        "'",
        "1",
        "2024",
        "²",
        "...",
        "!",
        "<",
    ],
    *["é", "É", "ß", "İ", "ΟΔΟΣ", "漢字", "🙂", "«"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"],
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = Random(0)
    vocabulary = jobs.load_vocabulary(name)
    tokenizer = load_reference_tokenizer(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    characters = map(chr, [*range(0x400), *rng.sample(range(0xE000, 0x20000), 2000)])
    texts += [f"a{c}b {c}{c} 1{c}.{c}  {c}" for c in characters]
    for batch in (texts + EDGE_CASE_TEXTS, [""], [None, "a"], ["<|endoftext|>"]):
        token_ids, offsets = vocabulary.encode(pa.array(batch, pa.string())).ids()
        for text, actual_ids in zip(
            batch, np.split(token_ids, offsets[1:-1]), strict=True
        ):
            assert (
                actual_ids.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            ), text


def test_merges_lowest_rank_leftmost_pair_first_per_sequence():
    merge_table = MergeTable([(0, 0, 2), (1, 0, 3), (2, 2, 4)])
    symbols = np.array([0, 0, 0, 0, 0, 1, 0, 0, 1, 0, 1])
    merged, offsets = merge_table.merge(symbols, np.array([0, 5, 8, 10, 11]))
    assert [seq.tolist() for seq in np.split(merged, offsets[1:-1])] == [
        [4, 0],
        [1, 2],
        [3],
        [1],
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(load_reference_tokenizer("byte_bpe_50k.json").to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported layouts"):
        Vocabulary(str(tmp_path / "other.json"))


@pytest.mark.side_by_side
def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        token_count = len(tokenizer.encode(row["text"], add_special_tokens=False))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 512)
        )
    assert_same_rows(collect_rows(jobs.token_counts(spark, sample_dir)), expected)


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = jobs.load_vocabulary("byte_bpe_50k.json")
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    docs_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs_df = docs_df.selectExpr("*", "'' AS n_tokens")
    expected = [
        (None, text, len(tokenizer.encode(text or ""))) for text in EDGE_CASE_TEXTS * 2
    ]
    assert_same_rows(collect_rows(count_tokens(docs_df, vocabulary)), expected)
    assert count_tokens(table(spark, []), vocabulary).collect() == []
