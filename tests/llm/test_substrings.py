from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from stockval.llm import jobs
from stockval.llm.sql import REPEATED_PASSAGES
from stockval.llm.substrings import estimate_counts, remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_words,
    split_on_whitespace,
    table,
)

pytestmark = pytest.mark.side_by_side


def brute_force_substring_dedup(rows, width):
    def sliding_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    ranked_docs = [
        (i, math.inf if i is None else i, split_on_whitespace(text)) for i, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in ranked_docs:
        for _, window in sliding_windows(words):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, words in ranked_docs:
        duplicate_starts = [
            start
            for start, window in sliding_windows(words)
            if min_rank_by_window[window] < rank
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words = tuple(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_words


def test_sample_documents_match_sql_reference(spark, sample_dir):
    assert_matches_sql(
        jobs.substring_dedup(spark, sample_dir), REPEATED_PASSAGES, sample_dir
    )


@pytest.mark.parametrize("width", [1, 7, 50])
def test_matches_brute_force(spark, width):
    rng = Random(width)
    passage = generate_words(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 50_000) + passage),
        "la " * 300,
    ]
    for _ in range(400):
        start = rng.randrange(60)
        excerpt = passage[start : start + width + rng.randint(-1, 9)]
        words = (
            generate_words(rng, rng.randrange(30), 4)
            + excerpt
            + generate_words(rng, rng.randrange(3))
        )
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += [
        *rows[:30],
        (None, texts[-1]),
        (None, "nothing but itself"),
        (2**62, "la " * 50),
    ]
    result_df = remove_repeated_passages(
        table(spark, rows), window_words=width, block_bytes=20_000
    )
    actual = [
        (*row[:3], tuple(split_on_whitespace(row.kept_text)))
        for row in result_df.drop("text").collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, width))


def test_duplicate_rows_exceeding_block_size_get_same_result(spark):
    rng = Random(5)
    passage = generate_words(rng, 20)
    rows = [
        (i, " ".join(generate_words(rng, 9) + passage[: i % 20])) for i in range(100)
    ]
    rows += (
        [rows[59]] * 300 + [(None, rows[19][1])] * 300 + [(59, None), (59, "")] * 200
    )
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    docs_df = table(spark, indexed_rows, "doc_id long, text string, text_hash int")
    result_rows = remove_repeated_passages(
        docs_df, window_words=5, block_bytes=5_000
    ).collect()
    assert_same_rows([row[:3] for row in result_rows], indexed_rows)
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split_on_whitespace(r.kept_text)))
        for r in result_rows
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, 5))


def test_texts_are_shuffled_once(spark, sample_dir):
    result_df = remove_repeated_passages(
        jobs.read(spark, sample_dir, "documents")
    ).select("n_removed")
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "a b c", "x", 7, 0), (2, " p\n\nq a  b\tc r\ns a b c ", None, 8, 0)]
    rows.append((3, None, "", 9, 0))
    docs_df = table(
        spark, rows, "key long, body string, text string, `a.b` int, n_words int"
    )
    result_df = remove_repeated_passages(
        docs_df, window_words=3, id_column="key", text_column="body"
    )
    assert result_df.columns == [*docs_df.columns, "n_removed", "removed", "kept_text"]
    assert collect_rows(result_df.orderBy("key")) == [
        (*rows[0][:4], 3, 0, [], "a b c"),
        (*rows[1][:4], 10, 6, [(2, 3), (7, 3)], " p\n\nq r\ns"),
        (*rows[2][:4], 0, 0, [], ""),
    ]


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    distinct_keys = np.unique(
        np.random.default_rng(0).integers(-(2**31), 2**31, 50_000, np.int32)
    )
    counts = np.where(np.arange(len(distinct_keys)) % 10 == 0, 3, 1)
    estimates = estimate_counts(np.repeat(distinct_keys, counts))
    true_counts = np.repeat(counts, counts)
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
