from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from stockval.llm import minhash
from stockval.llm.near_duplicates import near_duplicate_groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table
from tests.llm.similar import (
    brute_force_near_duplicates,
    apply_random_edits,
    assign_doc_ids,
    generate_templated_pages,
)
from tests.reads import count_staging_dirs, create_session_with_scratch_dir

pytestmark = pytest.mark.side_by_side


def assert_matches_brute_force(spark, rows, width=3, threshold="0.85", **options):
    documents = table(spark, rows).selectExpr(
        "*", "1 AS labels", "2 AS kept", "3 AS `a.b`"
    )
    actual = near_duplicate_groups(
        documents, shingle_words=width, threshold=float(threshold), **options
    )
    expected = brute_force_near_duplicates(rows, width, Fraction(threshold))
    assert_same_rows(collect_rows(actual), expected)
    return sum(not is_kept for *_, is_kept in expected)


def test_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    rng = Random(1)
    base = generate_words(rng, 104)
    long_doc = generate_words(rng, 60_000)
    chain = generate_words(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    other = generate_words(rng, 104)
    word_lists = [
        base,
        base[:84],
        other,
        other[:83],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 10)]
    rows = [*enumerate(texts, start=6000), *assign_doc_ids(rng, word_lists)]
    rows += [
        (None, "x"),
        rows[-1],
        (7000, "first text"),
        (7000, "x"),
        (7001, "first text"),
    ]
    assert assert_matches_brute_force(spark, rows, width=5, threshold="0.8") > 35


def test_dense_clusters_match_brute_force(spark):
    """Most edited copies connect only through a few lightly edited ones, and many have no match."""
    rng = Random(2)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 90)
    hub = generate_words(rng, 100)
    word_lists = [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(400)]
    word_lists += [apply_random_edits(rng, base, 1) for _ in range(2)]
    word_lists += [
        passage + generate_words(rng, rng.randint(6, 40)) for _ in range(300)
    ]
    word_lists += [hub + generate_words(rng, 17) for _ in range(200)] + [hub] * 100
    assert (
        350
        < assert_matches_brute_force(
            spark, assign_doc_ids(rng, word_lists), leaf_size=2
        )
        < 900
    )


def test_templated_pages_match_brute_force_and_only_result_stays_staged(
    spark, tmp_path
):
    rows = assign_doc_ids(Random(5), generate_templated_pages(Random(5), 900, values=8))
    assert (
        20
        < assert_matches_brute_force(
            create_session_with_scratch_dir(spark, tmp_path), rows
        )
        < 800
    )
    assert count_staging_dirs(tmp_path) == 1


def test_lsh_forest_bounds_candidate_pair_count(spark):
    rng = Random(3)
    base = generate_words(rng, 200)
    documents = table(
        spark,
        assign_doc_ids(rng, [apply_random_edits(rng, base, 1) for _ in range(2000)]),
    )
    signatures = minhash.with_signatures(documents, 3, trees=4)
    candidate_pairs = minhash.find_candidate_pairs(signatures, leaf_size=8)
    assert 2000 < candidate_pairs.filter("b IS NOT NULL").count() < 2000 * 4 * 8 / 2


def test_heavily_duplicated_rows_are_compared_once(spark):
    """Without deduplication, comparing all copies of the two rows would take 400 million pairs."""
    text = " ".join(generate_words(Random(4), 40))
    documents = spark.range(40_000).selectExpr(
        "id % 2 AS doc_id", f"'{text} ' || id % 2 AS text"
    )
    counts_df = (
        near_duplicate_groups(documents).groupBy("doc_id", "component_id").count()
    )
    assert_same_rows(collect_rows(counts_df), [(0, 0, 20_000), (1, 0, 20_000)])


def test_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
