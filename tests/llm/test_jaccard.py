from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockval.llm import jobs
from stockval.llm.jaccard import jaccard_groups, jaccard_pairs
from stockval.llm.prefix_filter import HASH_BITS, Tile
from stockval.llm.prefix_join import PrefixJoin
from stockval.llm.shingles import with_shingles
from stockval.llm.sql import JACCARD_GROUPS
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, generate_words, table
from tests.llm.similar import (
    brute_force_near_duplicates,
    apply_random_edits,
    assign_doc_ids,
    shingles,
    generate_templated_pages,
)

pytestmark = pytest.mark.side_by_side


class TileJoinSpy(PrefixJoin):
    """A PrefixJoin that records how many sets are sent to tiles in each round."""

    def __init__(self, spark, word_lists):
        documents = table(spark, enumerate(map(" ".join, word_lists)))
        super().__init__(with_shingles(documents, 5), Fraction(4, 5), block_sets=32)
        self.sent = []

    def _links(self, members, thorough, connecting):
        tile_count_expr = (
            "outer_blocks + IF(inside, 0, inner_blocks - 1)" if thorough else "1"
        )
        self.sent.append(members.selectExpr(f"sum({tile_count_expr})").first()[0])
        return super()._links(members, thorough, connecting)


def assert_matches_brute_force(spark, rows, width=5, threshold="0.8", **options):
    documents = table(spark, rows).selectExpr(
        "*", "1 AS prefix", "2 AS row", "3 AS `a.b`"
    )
    actual = jaccard_groups(
        documents, shingle_words=width, threshold=float(threshold), **options
    )
    expected = brute_force_near_duplicates(rows, width, Fraction(threshold))
    assert_same_rows(collect_rows(actual), [row[:3] for row in expected])
    return sum(not is_kept for *_, is_kept in expected)


def make_mixed_corpus(rng):
    base = generate_words(rng, 160)
    passage = generate_words(rng, 90)
    hub = generate_words(rng, 100)
    word_lists = [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(150)]
    word_lists += [apply_random_edits(rng, base, 1), base[:140]]
    word_lists += [
        passage + generate_words(rng, rng.randint(6, 40)) for _ in range(100)
    ]
    word_lists += [hub + generate_words(rng, 23) for _ in range(100)] + [hub] * 50
    return assign_doc_ids(
        rng, word_lists + generate_templated_pages(rng, 500, slots=8, values=9)
    )


def test_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(jobs.jaccard_join(spark, sample_dir), JACCARD_GROUPS, sample_dir)


def test_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    rng = Random(1)
    base, other, long_doc, chain = (
        generate_words(rng, length) for length in (104, 104, 60_000, 400)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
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
    assert assert_matches_brute_force(spark, rows) > 35


@pytest.mark.parametrize("block_sets, orders", [(1024, 3), (12, 5)])
def test_large_groups_match_brute_force(spark, block_sets, orders):
    rows = make_mixed_corpus(Random(block_sets))
    assert (
        200
        < assert_matches_brute_force(spark, rows, block_sets=block_sets, orders=orders)
        < 890
    )


@pytest.mark.parametrize("threshold", ["0.5", "1"])
def test_short_documents_with_small_vocabulary(spark, threshold):
    rng = Random(2)
    rows = assign_doc_ids(
        rng, [generate_words(rng, rng.randrange(14), 5) for _ in range(300)]
    )
    assert assert_matches_brute_force(spark, rows, width=2, threshold=threshold) > 10


def test_jaccard_pairs_lists_all_similar_pairs_of_distinct_sets(spark):
    rows = make_mixed_corpus(Random(3))
    first_id_by_set = {}
    expected = []
    for doc_id, text in sorted(rows):
        first_id = first_id_by_set.setdefault(frozenset(shingles(text, 5)), doc_id)
        expected += [(first_id, doc_id, 1.0)] * (first_id != doc_id)
    for (left, left_id), (right, right_id) in combinations(first_id_by_set.items(), 2):
        overlap = len(left & right)
        if 5 * overlap >= 4 * (union_size := len(left) + len(right) - overlap):
            expected.append((left_id, right_id, overlap / union_size))
    assert_same_rows(
        collect_rows(jaccard_pairs(table(spark, rows), block_sets=12)), expected
    )


def test_additional_hash_orders_prune_false_positives():
    """The two sets overlap only in the first third of the hash range."""
    step = 2**HASH_BITS // 30
    phrases = [
        [n * step + 100 + (n >= 10) * offset for n in range(30)] for offset in (0, 1)
    ]
    common_fields = {"size": 30, "weights": [1] * 30, "buckets": [1], "reaches": [30]}
    rows = pa.Table.from_pylist(
        [{**common_fields, "phrases": hashes} for hashes in phrases]
    )
    for orders, expected in [(1, [0]), (3, [])]:
        tile = Tile(rows, Fraction(4, 5), orders)
        assert (
            tile.filtered(1, tile.met_before(1, np.ones(2, bool))).tolist() == expected
        )


def test_connects_near_duplicates_without_comparing_all_blocks(spark):
    """Each copy matches only the original, but a truncated copy looks like the better cluster centre."""
    rng = Random(4)
    base = generate_words(rng, 200)
    join = TileJoinSpy(
        spark,
        [base[:170], base, *(apply_random_edits(rng, base, 3) for _ in range(1500))],
    )
    assert collect_rows(join.connecting_links().groupBy("root").count()) == [(0, 1501)]
    assert len(join.sent) <= 2


def test_join_scales_subquadratically_on_templated_pages(spark):
    sent_counts = []
    for num_pages in (2000, 8000):
        join = TileJoinSpy(spark, generate_templated_pages(Random(5), num_pages))
        join.connecting_links()
        sent_counts.append(sum(join.sent))
    assert sent_counts[1] <= 2.5**2 * sent_counts[0]


def test_empty_input(spark):
    assert jaccard_groups(table(spark, [])).collect() == []
    assert jaccard_pairs(table(spark, [])).collect() == []
