from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from stockval.llm import jobs
from stockval.llm.packing import assemble_sequences, split_into_pieces, pack
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, table
from tests.llm.test_tokens import load_reference_tokenizer

pytestmark = pytest.mark.side_by_side


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_packs_sample_documents(spark, sample_dir):
    tokenizer = load_reference_tokenizer(jobs.PACKING_TOKENIZER)
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed = jobs.sequence_packing(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert validate_and_count_sequences(packed, 4096) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 4096
    )


@pytest.mark.parametrize(
    "choices",
    [range(1, 1001), range(1, 20), [334], [501, 1], [1000, 300, 300, 300, 90, 7]],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, choices):
    lengths = Random(0).choices(choices, k=3000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    packed = pack(
        table(session, enumerate(lengths), "id long, length int"), 1000
    ).collect()
    assert_same_rows([row[:2] for row in packed], enumerate(lengths))
    assert validate_and_count_sequences(packed, 1000) <= 1.02 * best_fit_decreasing(
        lengths, 1000
    )


def test_packing_round_trips_tokens_of_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 63),
        (21, "a " * 64),
        (3, "x"),
        (None, "left out"),
    ]
    documents = table(spark, rows).selectExpr("*", "0 AS length", "0 AS ids")
    vocabulary = jobs.load_vocabulary("word_bpe_49k.json")
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    packed_df = pack(
        split_into_pieces(documents, vocabulary, max_tokens=64, end_id=1), 64
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    for doc_id, text in rows[:-1]:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert actual == expected


def test_invalid_lengths_and_empty_input(spark):
    pieces = table(
        spark, [(n, "old") for n in (None, 0, 11, 10)], "size int, offset string"
    )
    unassigned = [(None, None, None), (0, None, None), (11, None, None)]
    assert_same_rows(
        collect_rows(pack(pieces, 10, length_column="size")), [*unassigned, (10, 0, 0)]
    )
    assert pack(pieces.limit(0), 10, length_column="size").collect() == []
