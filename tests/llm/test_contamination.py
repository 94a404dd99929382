from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from stockval.llm import contamination, jobs
from stockval.llm.contamination import find_contamination
from stockval.llm.sql import BENCHMARK_OVERLAP
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    generate_words,
    table,
)

pytestmark = pytest.mark.side_by_side

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(text)))


def brute_force_contamination(rows, items):
    items_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            items_by_window[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in range(1, 14):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        jobs.decontamination(spark, sample_dir), BENCHMARK_OVERLAP, sample_dir
    )


@pytest.mark.parametrize("vocabulary, shortest", [(2, 9), (40, 1)])
def test_matches_brute_force(spark, vocabulary, shortest):
    """A two-word vocabulary forces hash ties; varied item lengths cover every fingerprint type."""
    rng = Random(vocabulary)
    item_words = [
        generate_words(rng, length, vocabulary) for length in range(shortest, 30)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(item_words)]
    items += [items[-1], (None, "no id"), (100, None), (101, "?!"), (102, "Éa b")]
    items += [(5, "other text"), (103, "p q"), (104, "p q r")]
    texts = [*EDGE_CASE_TEXTS, "No, ID!", "éa b", "ÉA-B", "other_text", "p q r"]
    texts.append(" ".join(generate_words(rng, 30_000, 50)))
    for _ in range(300):
        excerpt = rng.choice(item_words)[rng.choice([0, 0, 3]) :][: rng.randint(11, 16)]
        words = generate_words(rng, rng.randrange(9), vocabulary) + excerpt
        words += generate_words(rng, rng.randrange(2))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words).upper())
    rows = [*enumerate(texts), (None, texts[-1]), (20, texts[20]), (21, texts[22])]

    documents = table(spark, rows).selectExpr(
        "*", "1 AS words", "2 AS key", "3 AS item_id"
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in find_contamination(
            documents, table(spark, items, ITEMS_SCHEMA)
        ).collect()
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = "a b c d e f g h i j k l m"
    documents = table(spark, [(1, "x " * 247 + item), (2, "x " * 248 + item)])
    actual = find_contamination(
        documents, table(spark, [(9, item)], ITEMS_SCHEMA)
    ).orderBy("doc_id")
    assert collect_rows(actual) == [
        (1, 260, 13, [(247, 13)], ["9"], True),
        (2, 261, 13, [(248, 13)], ["9"], False),
    ]


def test_preserves_heavily_duplicated_rows(spark):
    item = " ".join(generate_words(Random(0), 40))
    documents = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        f"IF(id % 3 = 0, 'see {item}', 'clean') AS text",
    )
    actual = find_contamination(documents, table(spark, [(9, item)], ITEMS_SCHEMA))
    counts_df = actual.groupBy("n_words", "n_hit", "contaminated").count()
    assert_same_rows(
        collect_rows(counts_df), [(41, 40, True, 10_000), (1, 0, False, 20_000)]
    )


def test_shared_instruction_does_not_cause_join_fan_out(spark):
    rng = Random(1)
    instruction = " ".join(generate_words(rng, 30))
    items = [(item_id, f"{instruction} q{item_id // 2} now") for item_id in range(2000)]
    rows = [(doc_id, f"see {instruction} q{doc_id * 9}") for doc_id in range(200)]
    documents = table(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(documents, benchmark).drop("matches").collect()
    assert_same_rows(
        [(*r[:3], tuple(r[3]), r[4]) for r in actual],
        brute_force_contamination(rows, items),
    )

    windows = contamination._build_benchmark_windows(benchmark, "item_id", "text", 13)
    all_starts_expr = (
        "array(named_struct('first', -5, 'last', 40, 'length', 13)) AS starts"
    )
    texts = documents.selectExpr("doc_id AS key", "text")
    hits = texts.selectExpr("key", all_starts_expr)
    joined_df = contamination._verify_matches(
        texts, hits, contamination._map_windows_to_items(windows)
    )
    assert joined_df.count() == sum(row.n_hit - 12 for row in actual)


def test_empty_tables(spark):
    clean_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_rows(clean_df) == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
