from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from stockval.llm import jobs
from stockval.sources.scratch import materialize
from tests.llm.corpus import table
from tests.llm.test_classifiers import generate_random_text
from tests.llm.test_packing import validate_and_count_sequences

pytestmark = pytest.mark.side_by_side

SCHEMA = "doc_id long, text string, lang string, n_chars long, score int, kept int, others int"


def write_inputs(spark, data_dir, rows, benchmark_texts):
    documents = [
        (i, text, lang, text and len(text) or 0, 1, 2, 3) for i, text, lang in rows
    ]
    table(spark, documents, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, enumerate(benchmark_texts), "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    texts = {
        i: generate_random_text(rng, "abcdefgh" if i % 2 else "stuvwxyz", 120)
        for i in range(30)
    }
    texts[31] = generate_random_text(rng, "abcdefgh", 40_000)
    clean_ids = set(texts)
    benchmark_text = generate_random_text(rng, "abcdefgh", 20)
    unique_text = generate_random_text(rng, "abcdefgh", 90)
    texts |= {
        101: None,
        103: "12 34",
        201: texts[1],
        203: texts[3] + " abc",
        301: f"{unique_text}\n{texts[5][:299]}",
        303: texts[7][:299],
        401: f"{generate_random_text(rng, 'abcdefgh', 100)} {benchmark_text}",
    }
    rows = [(i, text, "aa" if i % 2 else "bb") for i, text in texts.items()]
    data_dir = write_inputs(
        spark, tmp_path, [*rows, rows[0], (None, unique_text, None)], [benchmark_text]
    )

    docs_df, remaining_ids = jobs.read(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        remaining_ids.append({row.doc_id for row in docs_df.collect()} - clean_ids)
    assert remaining_ids == [
        {None, 201, 203, 301, 303, 401},
        {301, 303, 401},
        {301, 401},
        {301},
    ]
    expected = sorted([*((i, texts[i]) for i in clean_ids), (301, unique_text)])
    actual = docs_df.orderBy("doc_id").drop("lang").collect()
    assert actual == [(i, text, len(text), 1, 2, 3) for i, text in expected]

    packed = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in packed if row.piece == 0) == [
        i for i, _ in expected
    ]
    chunk_lengths = [row.length for row in packed if row.doc_id == 31]
    assert sum(chunk_lengths) > 40_000 and validate_and_count_sequences(
        packed, 4096
    ) <= 3 + len(chunk_lengths)


def test_language_filter_keeps_unlabelled_corpus(spark):
    docs_df = table(spark, [(1, "some text"), (2, None)]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, "").collect()
        == docs_df.collect()
    )


def test_deduplication_keeps_max_row_per_id(spark):
    rows = [
        (1, "a", "zz"),
        (1, "b", "de"),
        (1, "b", "en"),
        (1, "b", "en"),
        (2, "c", None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    assert (
        sorted(corpus_pipeline.drop_near_duplicates(spark, docs_df, "").collect())
        == rows[3:]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
