"""Test that slicing skewed groups changes the partitioning but not the results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stockval.operators.ordered import (
    MAX_SLICES,
    SLICE_ROWS_SETTING,
    PrecedingMax,
    GroupMin,
    GroupSum,
    LastNonNull,
    OrderedGroups,
    RunningSum,
    rank_overall,
)
from stockval.plans.inputs import open_ledger
from tests.compare import assert_same_rows, collect_rows
from tests.tables import LedgerBuilder

pytestmark = pytest.mark.side_by_side

GROUPS = OrderedGroups(("key",), ("place",))
MEASURES = {
    "so_far": RunningSum("amount"),
    "peak": PrecedingMax("amount"),
    "seen": LastNonNull("rare"),
    "total": GroupSum("amount"),
    "lowest": GroupMin("rare"),
}


@pytest.fixture(scope="module")
def rows(slicing_spark):
    """Return a skewed DataFrame: key 0 has half the rows, and ``rare`` is all null in most slices."""
    return slicing_spark.range(2000).selectExpr(
        "IF(id % 2 = 0, 0, id % 300) AS key",
        "id AS place",
        "nullif(id * 7919 % 101 - 50, 3) AS amount",
        "IF(id % 700 IN (350, 351), -id, NULL) AS rare",
    )


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_scan_matches_unsliced_window(rows, descending):
    sliced_groups = GROUPS.cut_for(rows)
    assert sliced_groups.most_cuts > 4

    def collect_measures(groups):
        measures_df = groups.scan(rows, descending=descending, **MEASURES)
        return collect_rows(measures_df.select("place", *MEASURES))

    assert_same_rows(collect_measures(sliced_groups), collect_measures(GROUPS))


def test_history_with_single_header_is_sliced(slicing_spark):
    builder = LedgerBuilder()
    header_id = builder.document(1, date(2023, 1, 1))
    for _ in range(3000):
        builder.line(header_id, 1, 1, 1)
    ledger = builder.ledger(slicing_spark)
    numbered_df = ledger.histories.scan(ledger.purchases, number=RunningSum("1"))
    slice_stats = numbered_df.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.max("number").alias("last")
    )
    max_slice_rows, max_row_number = slice_stats.selectExpr(
        "max(rows)", "max(last)"
    ).first()
    assert max_slice_rows == 3
    assert max_row_number == 3000


def test_only_large_groups_in_large_input_are_sliced(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 = 0, id % 1000, -1) AS key", "id AS place"
    )
    assert GROUPS.cut_for(skewed_df).cuts["key"].to_pylist() == [-1]


def test_slice_limit_prioritizes_large_groups(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "4")
    df = session.range(8 * MAX_SLICES).selectExpr(
        "IF(id < 40, -1, id) AS key", "id AS place"
    )
    assert GROUPS.cut_for(df).most_cuts == 9


def test_edge_case_data_is_sliced(slicing_spark, awkward_dir):
    assert open_ledger(slicing_spark, awkward_dir).histories.most_cuts > 4


def test_small_groups_are_not_sliced(spark):
    small_df = spark.range(1000).selectExpr("0 AS key", "id AS place")
    assert GROUPS.cut_for(small_df).cuts is None


def test_overall_ranking_is_gapless_across_slices(slicing_spark):
    scores = slicing_spark.range(1000).selectExpr("id", "id % 7 AS score")
    ranked_df = rank_overall(scores, "score", ["id"], rank=RunningSum("1"))
    expected_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 7), row_id))
    assert_same_rows(
        collect_rows(ranked_df.select("rank", "id")), enumerate(expected_ids, start=1)
    )
