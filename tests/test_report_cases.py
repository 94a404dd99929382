"""Boundary tests for reports, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from stockval.plans import quality, reports, valuation
from stockval.plans.inputs import STOCKTAKE_DATE
from tests.compare import collect_rows
from tests.tables import LedgerBuilder, write_tables

pytestmark = pytest.mark.side_by_side


def days_before_stocktake(days):
    return STOCKTAKE_DATE - timedelta(days=days)


def make_stock_with_values(*values):
    """Return a ledger builder in which items 1, 2, ... have the given stock values at the stocktake."""
    builder = LedgerBuilder()
    for item, value in enumerate(values, start=1):
        builder.buy(item, days_before_stocktake(1), value, 1)
        builder.count(item, STOCKTAKE_DATE, value)
    return builder


def result(job, spark, data_dir, builder, *columns):
    return sorted(
        collect_rows(
            job(spark, write_tables(data_dir, builder.tables)).select(*columns)
        )
    )


def test_abc_class_ends_when_cumulative_share_equals_threshold(spark, tmp_path):
    builder = make_stock_with_values(50, 30, 10, 5, 5)
    classes = result(
        reports.abc_item_classes, spark, tmp_path, builder, "item_id", "abc_class"
    )
    assert classes == [(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "C")]


def test_audit_sample_intervals_include_upper_bound(spark, tmp_path):
    """Sampling points are 5, 15, ..., 195, and cumulative item values are 5, 14, 25 and 200."""
    builder = make_stock_with_values(5, 9, 11, 175)
    hits = result(
        reports.stock_audit_sample, spark, tmp_path, builder, "item_id", "hits"
    )
    assert hits == [(1, 1), (3, 2), (4, 17)]


def test_dead_stock_starts_181_days_after_last_receipt(spark, tmp_path):
    builder = LedgerBuilder()
    for item, idle_days in {1: 180, 2: 181, 3: 181}.items():
        builder.buy(item, days_before_stocktake(idle_days), 10, 3)
        builder.count(item, STOCKTAKE_DATE, 4 if item < 3 else 0)
    builder.buy(2, days_before_stocktake(2), 0, 9)
    builder.count(4, STOCKTAKE_DATE, 1)
    columns = ("item_id", "last_purchase_date", "stock_value")
    dead_stock_rows = result(reports.dead_stock, spark, tmp_path, builder, *columns)
    assert dead_stock_rows == [(2, days_before_stocktake(181), 12), (4, None, None)]


def test_trailing_average_window_includes_previous_89_days(spark, tmp_path):
    builder = LedgerBuilder()
    for days, cost in {90: 100, 89: 2, 0: 4}.items():
        builder.buy(1, days_before_stocktake(days), 10, cost)
    columns = ("business_date", "total_quantity", "average_cost")
    averages = result(reports.trailing_average_cost, spark, tmp_path, builder, *columns)
    assert averages == [
        (days_before_stocktake(90), 10, 100),
        (days_before_stocktake(89), 20, 51),
        (days_before_stocktake(0), 20, 3),
    ]


def test_stock_value_is_forward_filled_for_months_without_counts(spark, tmp_path):
    builder = LedgerBuilder()
    builder.buy(1, date(2024, 1, 2), 10, 2)
    builder.count(1, date(2024, 1, 31), 8)
    builder.count(1, date(2024, 3, 1), 3)
    builder.count(2, date(2024, 3, 31), 5)
    columns = ("month_end", "item_count", "unvalued_count", "stock_value")
    assert result(
        reports.month_end_stock_value, spark, tmp_path, builder, *columns
    ) == [
        (date(2024, 1, 31), 1, 0, 16),
        (date(2024, 2, 29), 1, 0, 16),
        (date(2024, 3, 31), 2, 1, 6),
    ]


def test_cost_is_tie_sensitive_only_when_same_day_purchases_are_partially_allocated(
    spark, tmp_path
):
    builder = LedgerBuilder()
    for item, counted_quantity in {1: 5, 2: 19, 3: 25}.items():
        builder.buy(item, days_before_stocktake(1), 5, 7)
        builder.buy(item, days_before_stocktake(2), 10, 1)
        builder.buy(item, days_before_stocktake(2), 10, 3)
        builder.count(item, STOCKTAKE_DATE, counted_quantity)
    columns = ("item_id", "low_value", "high_value")
    tie_sensitive_rows = result(
        quality.tie_sensitive_costs, spark, tmp_path, builder, *columns
    )
    assert tie_sensitive_rows == [(2, 35 + 10 * 1 + 4 * 3, 35 + 10 * 3 + 4 * 1)]


def test_only_layers_older_than_previous_count_are_double_counted(spark, tmp_path):
    builder = LedgerBuilder()
    for item, purchase_age_days, counted_quantity in [
        (1, 8, 20),
        (2, 7, 20),
        (3, 8, 10),
    ]:
        builder.buy(item, days_before_stocktake(purchase_age_days), 6, 2)
        builder.count(item, days_before_stocktake(7), 7, 2)
        builder.buy(item, days_before_stocktake(1), 4, 5)
        builder.count(item, STOCKTAKE_DATE, counted_quantity)
    columns = ("item_id", "top_up_quantity", "old_quantity", "old_value")
    double_counted_rows = result(
        quality.double_counted_top_ups, spark, tmp_path, builder, *columns
    )
    assert double_counted_rows == [(1, 7, 6, 12)]


def test_fifo_net_of_returns_values_over_allocated_and_fully_returned_stock(
    spark, tmp_path
):
    builder = LedgerBuilder()
    for days, quantity, cost in [(3, 60, 1), (2, -50, 1), (1, 120, 2)]:
        builder.buy(1, days_before_stocktake(days), quantity, cost)
    builder.count(1, STOCKTAKE_DATE, 100)
    builder.buy(2, days_before_stocktake(2), 10, 5)
    builder.buy(2, days_before_stocktake(1), -10, 5)
    builder.count(2, STOCKTAKE_DATE, 3)
    columns = ("item_id", "method", "fifo")
    gross = result(
        valuation.fifo_cost_detail, spark, tmp_path / "gross", builder, *columns
    )
    net = result(
        valuation.fifo_cost_net_of_returns, spark, tmp_path / "net", builder, *columns
    )
    assert gross[0] == (1, "over_allocated", None)
    assert net == [(1, "covered", 2), (2, "last_purchase", 5)]
