"""Test the language, toxicity and quality models on held-out documents."""

from __future__ import annotations

import re
from dataclasses import replace
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockval.llm import jobs, language, toxicity
from stockval.llm.language import identify_language, train_language_model
from stockval.llm.quality import (
    score_quality,
    text_statistics,
    train_quality_model,
    with_statistics,
)
from stockval.llm.sampling import sample_balanced, bounded_sample
from stockval.llm.toxicity import score_toxicity, train_classifier_chain
from stockval.llm.words import slice_hashes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, read_sample_rows, table

pytestmark = pytest.mark.side_by_side

LABELLED_SCHEMA = "text string, lang string"


def join_held_out_labels(result_df, data_dir, table_name):
    labels_by_id = {
        row["doc_id"]: row for row in read_sample_rows(data_dir, table_name)
    }
    rows = result_df.collect()
    assert len(rows) == len(read_sample_rows(data_dir, "documents"))
    return [
        (row, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]


def edge_case_documents(spark):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    return table(spark, rows, "doc_id long, text string, score string")


def generate_random_text(rng, alphabet, num_words):
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(num_words))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    examples = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 'copy', string(id)) AS text",
        "IF(id % 300 = 1, 'rare', 'common') AS label",
    )
    balanced_df = sample_balanced(examples, "text", 100)
    sample = bounded_sample(balanced_df, 100, 10**6).toArrow().sort_by("key")
    weights = dict(zip(sample["label"].to_pylist(), sample["weight"].to_pylist()))
    assert 50 < len(set(sample["text"].to_pylist())) == sample.num_rows <= 100
    assert weights == {"rare": 1, "common": pytest.approx(4983 / 83)}
    repartitioned_df = sample_balanced(examples.repartition(5), "text", 100)
    assert (
        bounded_sample(repartitioned_df, 100, 10**6).toArrow().sort_by("key") == sample
    )
    sizes_df = (
        bounded_sample(balanced_df, 100, 40)
        .groupBy("label")
        .agg(F.sum(F.length("text")))
    )
    sizes = dict(collect_rows(sizes_df))
    assert sum(sizes.values()) <= 40 and min(sizes["rare"], sizes["common"]) > 15


def test_language_id_accuracy_on_sample_documents(spark, sample_dir):
    pairs = join_held_out_labels(
        jobs.language_id(spark, sample_dir), sample_dir, "documents"
    )
    accuracy = mean(row.lang_pred == labels["lang"] for row, labels in pairs)
    assert accuracy >= 0.97
    assert mean(row.score for row, _ in pairs) == pytest.approx(accuracy, abs=0.03)
    assert mean(row.rejected for row, _ in pairs) <= 0.02


def test_rejects_unknown_scripts_and_texts_without_letters(spark):
    rng = Random(0)
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "àéîöüß"}
    rows = [
        (generate_random_text(rng, letters, 30), lang)
        for lang, letters in [*alphabets.items()] * 40
    ]
    rows += [("abc", None), (None, "dd"), ("1", "dd")]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert model.languages == ("aa", "bb", "cc")
    test_df = table(
        spark,
        enumerate(
            generate_random_text(rng, letters, 30) for letters in ("ABCDEF", "жщюя")
        ),
    )
    known, unknown = identify_language(test_df, model).orderBy("doc_id").collect()
    assert (known.lang_pred, known.rejected, unknown.rejected) == ("aa", False, True)
    for row in identify_language(edge_case_documents(spark), model).collect():
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and (row.rejected or row.lang_pred != "und")
    assert identify_language(table(spark, []), model).collect() == []


def generate_multilingual_rows(rng, rows_per_language):
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "àéîöüß", "dd": "uvwxyz"}
    return [
        (generate_random_text(rng, alphabets[lang], 20), lang)
        for lang in [*alphabets] * rows_per_language
    ]


def test_learns_every_language_despite_very_long_texts(spark):
    rng = Random(3)
    rows = generate_multilingual_rows(rng, 30) + [
        (generate_random_text(rng, "abcdef", 9_000), "aa") for _ in range(30)
    ]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA), max_bytes=40_000)
    predictions_df = identify_language(table(spark, rows, LABELLED_SCHEMA), model)
    assert model.languages == ("aa", "bb", "cc", "dd")
    assert predictions_df.filter("rejected OR lang != lang_pred").isEmpty()


def test_language_model_tolerates_many_singleton_labels(spark):
    rng = Random(4)
    noisy_rows = [
        (text, f"x{n}")
        for n, (text, _) in enumerate(generate_multilingual_rows(rng, 500))
    ]
    train_df = table(
        spark, generate_multilingual_rows(rng, 750) + noisy_rows, LABELLED_SCHEMA
    )
    test_df = table(spark, generate_multilingual_rows(rng, 50), LABELLED_SCHEMA)
    predictions_df = identify_language(test_df, train_language_model(train_df))
    assert predictions_df.filter("rejected OR lang != lang_pred").count() <= 2


def test_language_scores_match_reference_implementation(spark):
    def hash_ngram(ngram):
        hashed = int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32
        return (hashed ^ hashed >> 15) * 0x9E3779B1 % 2**32 >> 32 - language.BUCKET_BITS

    def predict(text):
        words = [
            b" %s " % word
            for word in re.findall(rb"[a-z\x80-\xFF]+", text.encode().lower())
        ]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        logits = model.output @ model.embeddings[:, list(map(hash_ngram, ngrams))].mean(
            axis=1
        )
        exp_logits = np.exp(
            logits * model.sharpness * len(ngrams) / (len(ngrams) + model.half_trust)
        )
        return model.languages[exp_logits.argmax()], pytest.approx(
            max(exp_logits) / sum(exp_logits), rel=1e-3
        )

    rng = Random(5)
    model = train_language_model(
        table(spark, generate_multilingual_rows(rng, 20), LABELLED_SCHEMA)
    )
    texts = [
        generate_random_text(rng, "abcDEFghi,9àu", num_words)
        for num_words in (1, 2, 3, 9, 40, 20_000, 5)
    ]
    documents = table(spark, enumerate(texts))
    actual = (
        identify_language(documents, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )
    assert collect_rows(actual) == list(map(predict, texts))

    tied_df = identify_language(
        documents, replace(model, output=model.output[[2, 2, 2, 2]])
    )
    assert set(collect_rows(tied_df.select("lang_pred", "score", "rejected"))) == {
        ("aa", 0.25, True)
    }


@pytest.mark.parametrize("job", [jobs.language_id, jobs.toxicity, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path, job):
    overrides = {
        "documents": {"lang": "'xx'"},
        "labels": {"quality": "1 - quality", "toxic": "1"},
    }
    for name, columns in overrides.items():
        df = jobs.read(spark, tiny_dir, name)
        for label_column, override_expr in columns.items():
            corrupted_label = F.when(jobs.held_out(), F.expr(override_expr)).otherwise(
                F.col(label_column)
            )
            df = df.withColumn(label_column, corrupted_label)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        collect_rows(job(spark, str(tmp_path))), collect_rows(job(spark, tiny_dir))
    )


def test_language_model_with_single_row_or_empty_training_set(spark):
    train_df = table(spark, [("some text", "en")], LABELLED_SCHEMA)
    for num_rows, expected in [(1, ("en", 1, False)), (0, ("und", 0, True))]:
        predictions_df = identify_language(
            train_df, train_language_model(train_df.limit(num_rows))
        )
        assert predictions_df.first()[2:] == expected


def test_toxicity_recall_and_false_positive_rate_on_sample_documents(spark, sample_dir):
    pairs = join_held_out_labels(jobs.toxicity(spark, sample_dir), sample_dir, "labels")
    assert mean(row.toxic for row, labels in pairs if labels["toxic"]) >= 0.6
    assert mean(row.toxic for row, labels in pairs if not labels["toxic"]) <= 0.03


def test_classifier_chain_uses_earlier_predictions_as_features(spark):
    """The abusive words are synthetic. The few rows with a ``toxic`` label cover few of them."""
    rng = Random(1)

    def make_example(doc_id, has_toxic_label):
        insult = rng.random() < 0.25
        threat = rng.random() < 0.25
        abusive_words = [f"i{rng.randrange(40)}"] * insult + [
            f"t{rng.randrange(40)}"
        ] * threat
        text = " ".join(generate_words(rng, 30, 99) + abusive_words)
        return (
            doc_id,
            text,
            insult,
            threat,
            (insult or threat) if has_toxic_label else None,
        )

    schema = "doc_id long, text string, insult boolean, threat boolean, toxic boolean"
    train_df = table(
        spark, [make_example(doc_id, doc_id < 80) for doc_id in range(3000)], schema
    )
    test_df = table(
        spark, [make_example(doc_id, True) for doc_id in range(400)], schema
    )

    def evaluate_accuracy(*categories):
        chain = train_classifier_chain(train_df, train_df, categories)
        scored = score_toxicity(test_df, chain).collect()
        return mean((row.toxic_score >= 0.5) == row.toxic for row in scored)

    assert evaluate_accuracy("insult", "threat", "toxic") >= 0.97
    assert evaluate_accuracy("toxic") < 0.8


def test_classifier_chain_scores_match_reference_implementation(spark):
    """The abusive words are synthetic."""

    def compute_expected_scores(text):
        words = re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())
        terms = {word[:n] for word in words for n in (*toxicity.STEM_BYTES, None)}
        terms.update(re.findall(rb"[!-/:-@\[-`{-~]+", text.encode()))
        hashes = [slice_hashes(t, np.array([0]), np.array([len(t)]))[0] for t in terms]
        scores = []
        for classifier in chain.links:
            features = [*(term in hashes for term in classifier.terms), *scores, 1]
            scores.append(1 / (1 + np.exp(-classifier.weights @ features)))
        return pytest.approx(tuple(scores), abs=1e-9)

    rng = Random(7)
    suffixes = ["", "", " Grumphing", " grumphers!!", " zork you", " GRUMPH, zork!!"]
    texts = [
        " ".join(generate_words(rng, 9, 50)) + rng.choice(suffixes) for _ in range(300)
    ]
    texts.append("calm " * 300_000 + "zork")
    rows = [
        (n, text, "rumph" in text.lower(), "zork" in text)
        for n, text in enumerate(texts)
    ]
    train_df = table(
        spark, rows, "doc_id long, text string, insult boolean, threat boolean"
    )
    chain = train_classifier_chain(
        train_df, train_df, ["insult", "threat"], max_bytes=10**6
    )
    actual = collect_rows(score_toxicity(train_df, chain).orderBy("doc_id"))
    assert [row[4:] for row in actual] == list(map(compute_expected_scores, texts))
    assert all((row[4] > 0.5, row[5] > 0.5) == row[2:4] for row in actual)


def test_toxicity_with_edge_case_rows_and_empty_training_set(spark):
    # "grumph" is a made-up insult.
    rows = [
        (n, f"text {n} {'grumph' * (n % 4 == 0)}", int(n % 4 == 0)) for n in range(80)
    ]
    rows += [rows[0], (80, None, 0), (81, "grumph", None), (None, "calm", 1)]
    train_df = table(spark, rows, "doc_id long, text string, toxic int")
    chain = train_classifier_chain(train_df, train_df, ["toxic"])
    assert (
        score_toxicity(edge_case_documents(spark), chain)
        .filter("toxic_score < 0.2")
        .count()
        == 16
    )
    long_text_df = table(spark, [(1, "calm " * 100_000 + "GRUMPH!")]).selectExpr(
        "*", "0 AS toxic_score"
    )
    assert score_toxicity(long_text_df, chain).first().toxic_score > 0.8
    assert score_toxicity(table(spark, []), chain).collect() == []
    untrained = train_classifier_chain(train_df, train_df.limit(0), ["toxic"])
    assert score_toxicity(long_text_df, untrained).first().toxic_score == 0


def test_quality_per_class_recall_on_sample_documents(spark, sample_dir):
    pairs = join_held_out_labels(
        jobs.quality_scores(spark, sample_dir), sample_dir, "labels"
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row, labels in pairs if labels["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_quality_scores_match_gaussian_posteriors(spark):
    rng = Random(2)
    labels = np.arange(300) % 3 > 0
    texts = [
        " ".join(generate_words(rng, rng.randint(5, 60), 60 if is_good else 40))
        for is_good in labels
    ]
    rows = [*zip(texts, labels.astype(int)), ("unlabelled", None)]
    train_df = with_statistics(
        table(spark, rows, "text string, quality int")
    ).repartition(3)
    model = train_quality_model(train_df)
    features = text_statistics(pa.array(texts))

    densities, class_masks = [], (~labels, labels)
    pooled = sum(
        mask.mean() * np.cov(features[mask].T, bias=True) for mask in class_masks
    )
    for mask in class_masks:
        size_weight = mask.sum() / (mask.sum() + features.shape[1])
        blended = pooled + 0.8 * size_weight * (
            np.cov(features[mask].T, bias=True) - pooled
        )
        diagonal = np.diag(np.diag(blended))
        covariance = (
            diagonal
            + 0.95 * size_weight * (blended - diagonal)
            + 1e-6 * np.eye(len(pooled))
        )
        precision = np.linalg.inv(covariance)
        deviations = features - features[mask].mean(axis=0)
        kernel = np.exp(
            -np.einsum("ij,jk,ik->i", deviations, precision, deviations) / 2
        )
        densities.append((mask.sum() + 1) * np.sqrt(np.linalg.det(precision)) * kernel)
    scores = (
        score_quality(table(spark, enumerate(texts)), model).orderBy("doc_id").collect()
    )
    assert [row.score for row in scores] == pytest.approx(densities[1] / sum(densities))
    assert all(
        0 <= row.score <= 1
        for row in score_quality(edge_case_documents(spark), model).collect()
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_duplicate_label_rows_count_once(spark, tiny_dir, tmp_path):
    documents, labels = (
        jobs.read(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    duplicates_df = documents.filter(jobs.held_out())
    documents.union(duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    labels.union(labels.filter("quality = 0")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline = collect_rows(jobs.quality_scores(spark, tiny_dir))
    expected = baseline + [row for row in baseline if row[1]]
    assert_same_rows(collect_rows(jobs.quality_scores(spark, str(tmp_path))), expected)


def test_quality_falls_back_to_prior_when_a_class_is_missing(spark):
    train_df = with_statistics(
        table(spark, [("fine", 1), (None, 1)], "text string, quality int")
    )
    for num_rows, prior in [(2, 0.75), (0, 0.5)]:
        scored_df = score_quality(
            train_df, train_quality_model(train_df.limit(num_rows))
        )
        assert collect_rows(scored_df.select("score")) == [(pytest.approx(prior),)] * 2
