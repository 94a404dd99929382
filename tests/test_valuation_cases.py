"""Valuation tests with hand-calculated results. ``40@15`` means a quantity of 40 at a cost of 15."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.errors import SparkRuntimeException

from stockval import (
    value_counts,
    value_requests,
    value_stocktake,
    value_worklist,
    value_worklist_since_count,
)
from stockval.operators.layers import build_audit_trail, build_stocktake_layers
from stockval.schema import COST_WORKLIST, VALUATION_REQUEST
from tests.compare import assert_same_rows, collect_rows
from tests.tables import LedgerBuilder, frame, guid

pytestmark = pytest.mark.side_by_side

COUNT_DATE = date(2024, 3, 10)


class ValuationCase(NamedTuple):
    """Inputs and expected costs. Events use ``days before the count:quantity@cost``, newest first."""

    counted: str | None
    purchases: str
    earlier_counts: str
    fifo: str | None
    since_count_fifo: str | None


CASES = {
    "topped up in full": ValuationCase(
        "100", "1:40@15 2:25@20", "7:50@10 14:20@8", "14.5", "14.5"
    ),
    "last layer cut": ValuationCase(
        "100", "1:40@15 2:25@20 3:45@8", "7:50@10 14:20@8", "13.8", "13.8"
    ),
    "still short": ValuationCase(
        "100", "1:40@15 2:25@20", "7:20@10 14:20@8", "15.294118", "15.294118"
    ),
    "not counted": ValuationCase(
        None, "1:40@15 2:25@20", "7:20@10 14:20@8", "15", "15"
    ),
    "cut and dropped": ValuationCase(
        "100",
        "1:40@15 2:25@20 3:30@20 4:45@18 5:20@17",
        "7:50@10 14:20@8",
        "17.9",
        "17.9",
    ),
    "exact fit": ValuationCase("30", "1:10@4 2:20@7 3:5@100", "", "6", "6"),
    "first layer cut": ValuationCase("5", "1:10@4", "", "4", "4"),
    "bought on the count day": ValuationCase("10", "0:10@99 2:10@3", "", "3", "3"),
    "older than the previous count": ValuationCase(
        "30", "1:10@4 19:20@1", "9:20@7", "2", "6"
    ),
    "same goods twice": ValuationCase("50", "1:10@4 19:20@1", "9:20@1", "1.6", "2"),
    "bought on the previous count day": ValuationCase(
        "30", "9:10@4", "9:20@7", "6", "7"
    ),
    "short without an earlier count": ValuationCase("30", "1:10@4", "", None, "4"),
    "never purchased": ValuationCase("30", "", "9:20@7", None, "7"),
    "zero count": ValuationCase("0", "1:10@4 2:20@7", "", "4", "4"),
    "same-day tie": ValuationCase("10", "1:10@8 1:10@2", "", "8", "8"),
    "placeholder cost": ValuationCase("20", "1:10@4", "9:20@0", "2", "2"),
    "over-allocated": ValuationCase("100", "1:120@1 2:-50@1 3:60@1", "", None, None),
    "zero divisor": ValuationCase("10", "1:0@4", "9:0@7", None, None),
    "neither counted nor purchased": ValuationCase(None, "", "9:20@7", None, None),
    "fractions": ValuationCase("3", "1:1.25@3.33 2:2.5@7.77", "", "5.92", "5.92"),
    "rounded only once": ValuationCase("20000.01", "1:0.01@2 2:20000@1", "", "1", "1"),
    "negative count behind a return": ValuationCase(
        "-2", "1:-5@4 2:10@7", "", None, "4"
    ),
    "only a return": ValuationCase("0", "1:-5@4", "", "4", "4"),
}
ITEM_IDS_BY_CASE = {name: item for item, name in enumerate(CASES, start=1)}


def _parse_events(text):
    for event in reversed(text.split()):
        age_days, amounts = event.split(":")
        yield COUNT_DATE - timedelta(days=int(age_days)), *amounts.split("@")


def _costs(field):
    costs = {
        ITEM_IDS_BY_CASE[name]: getattr(case, field) for name, case in CASES.items()
    }
    return {item: cost and Decimal(cost) for item, cost in costs.items()}


@pytest.fixture(scope="module")
def ledger(spark):
    builder = LedgerBuilder()
    for name, case in CASES.items():
        item = ITEM_IDS_BY_CASE[name]
        for purchase in _parse_events(case.purchases):
            builder.buy(item, *purchase)
        for count in _parse_events(case.earlier_counts):
            builder.count(item, *count)
        if case.counted is not None:
            builder.count(item, COUNT_DATE, case.counted)
        builder.buy(item, COUNT_DATE - timedelta(days=1), 1000, 55, unit=2)
        builder.line(guid(404_404), item, 1000, 66)
    return builder.ledger(spark)


def create_worklist_df(spark, items):
    return frame(spark, COST_WORKLIST, [(item,) for item in items])


def test_worklist_valuation_returns_expected_cost_for_every_row(spark, ledger):
    items = [*ITEM_IDS_BY_CASE.values(), 1, 404, None]
    valued_df = value_worklist(ledger, create_worklist_df(spark, items), 1, COUNT_DATE)
    assert_same_rows(
        collect_rows(valued_df), [(item, _costs("fifo").get(item)) for item in items]
    )


def test_valuation_since_previous_count_returns_expected_costs(spark, ledger):
    valued_df = value_worklist_since_count(
        ledger, create_worklist_df(spark, ITEM_IDS_BY_CASE.values()), 1, COUNT_DATE
    )
    assert dict(collect_rows(valued_df)) == _costs("since_count_fifo")


def test_purchases_on_previous_count_day_can_be_included(spark, ledger):
    worklist_df = create_worklist_df(spark, ITEM_IDS_BY_CASE.values())
    valued_df = value_worklist_since_count(
        ledger, worklist_df, 1, COUNT_DATE, include_count_day=True
    )
    cost_overrides = {ITEM_IDS_BY_CASE["bought on the previous count day"]: 6}
    assert dict(collect_rows(valued_df)) == _costs("since_count_fifo") | cost_overrides


def test_request_valuation_returns_expected_costs(spark, ledger):
    requests_df = frame(
        spark,
        VALUATION_REQUEST,
        [(1, COUNT_DATE, item) for item in ITEM_IDS_BY_CASE.values()],
    )
    valued_df = value_requests(ledger, requests_df).select("item_id", "fifo")
    assert dict(collect_rows(valued_df)) == _costs("fifo")


def test_count_valuation_returns_expected_costs(ledger):
    valued_df = (
        value_counts(ledger)
        .filter(f"count_date = '{COUNT_DATE}'")
        .select("item_id", "fifo")
    )
    counted_items = [
        ITEM_IDS_BY_CASE[name]
        for name, case in CASES.items()
        if case.counted is not None
    ]
    assert dict(collect_rows(valued_df)) == {
        item: _costs("fifo")[item] for item in counted_items
    }


def test_null_costs_include_null_reason(ledger):
    unvalued_df = value_stocktake(ledger, COUNT_DATE).filter("fifo IS NULL")
    assert dict(collect_rows(unvalued_df.select("item_id", "null_reason"))) == {
        ITEM_IDS_BY_CASE["short without an earlier count"]: "no_earlier_count",
        ITEM_IDS_BY_CASE["never purchased"]: "never_purchased",
        ITEM_IDS_BY_CASE["neither counted nor purchased"]: "never_purchased",
        ITEM_IDS_BY_CASE["over-allocated"]: "over_allocated",
        ITEM_IDS_BY_CASE["negative count behind a return"]: "over_allocated",
        ITEM_IDS_BY_CASE["zero divisor"]: "zero_divisor",
    }


def test_audit_trail_shows_used_and_unused_layers(ledger):
    audit_trail_df = build_audit_trail(build_stocktake_layers(ledger, COUNT_DATE))
    layers_df = audit_trail_df.filter(
        f"item_id = {ITEM_IDS_BY_CASE['cut and dropped']}"
    )
    assert_same_rows(
        collect_rows(
            layers_df.select("running_quantity", "capped_quantity", "taken_quantity")
        ),
        [(40, 40, 40), (65, 65, 25), (95, 95, 30), (140, 100, 5), (160, 100, 0)],
    )


@pytest.mark.parametrize(
    ("value", "case", "reason"),
    [
        (value_worklist, "over-allocated", "over_allocated"),
        (value_worklist, "zero divisor", "zero_divisor"),
        (value_worklist_since_count, "over-allocated", "over_allocated"),
        (value_worklist_since_count, "zero divisor", "zero_divisor"),
    ],
)
def test_strict_valuation_raises_with_item_id(spark, ledger, value, case, reason):
    valued_df = value(
        ledger,
        create_worklist_df(spark, [1, ITEM_IDS_BY_CASE[case]]),
        1,
        COUNT_DATE,
        strict=True,
    )
    with pytest.raises(
        SparkRuntimeException,
        match=f"item {ITEM_IDS_BY_CASE[case]} in unit 1: {reason}",
    ):
        valued_df.collect()


def test_strict_request_valuation_raises_with_item_id(spark, ledger):
    item = ITEM_IDS_BY_CASE["over-allocated"]
    requests_df = frame(spark, VALUATION_REQUEST, [(1, COUNT_DATE, item)])
    with pytest.raises(SparkRuntimeException, match=f"item {item} in unit 1"):
        value_requests(ledger, requests_df, strict=True).collect()


def test_strict_valuation_ignores_items_outside_worklist(spark, ledger):
    items = [
        1,
        ITEM_IDS_BY_CASE["never purchased"],
        ITEM_IDS_BY_CASE["short without an earlier count"],
    ]
    # Spark estimates this worklist to be large, so the ledger is not prefiltered to its items.
    worklist_df = (
        spark.range(10**7).toDF("item_id").filter(f"item_id IN {tuple(items)}")
    )
    assert ledger.narrowed_to(worklist_df).lines is ledger.lines
    valued_df = value_worklist(ledger, worklist_df, 1, COUNT_DATE, strict=True)
    assert dict(collect_rows(valued_df)) == {
        item: _costs("fifo")[item] for item in items
    }
