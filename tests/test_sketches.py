"""Tests that approximate aggregates match exact results within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from stockval.plans import reports
from stockval.schema import PURCHASE_HEADER, PURCHASE_LINE
from tests.compare import collect_rows
from tests.tables import LedgerBuilder, append_file, guid, write_tables

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def tables():
    """Generate a few frequent and thousands of rare items, with negative costs and an orphan line."""
    rng, builder = Random(5), LedgerBuilder()
    days = [date(2023, 1, 31), date(2023, 2, 1)]
    header_ids = [builder.document(unit, day) for unit in (1, 2**40) for day in days]
    for _ in range(30_000):
        item = (
            int(rng.paretovariate(0.6)) if rng.random() < 0.6 else rng.randrange(2**50)
        )
        quantity = rng.randint(-1, 3)
        cost = rng.randint(-9, 9999) / 100
        builder.line(rng.choice(header_ids), item, quantity, cost)
    builder.line(guid(404_404), 1, 1, "999999.99")
    return builder.tables


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    """Write the lines sorted by item across several files, so that partial sketches must be merged."""
    output_dir = write_tables(
        tmp_path_factory.mktemp("sketches"), {**tables, PURCHASE_LINE: []}
    )
    lines = sorted(tables[PURCHASE_LINE], key=lambda line: line[2])
    for start in range(0, len(lines), 5000):
        append_file(output_dir, PURCHASE_LINE, lines[start : start + 5000])
    return output_dir


def test_quantiles_are_observed_costs_within_rank_error(spark, tables, data_dir):
    costs_by_item = defaultdict(list)
    for _, _, item, _, cost in tables[PURCHASE_LINE]:
        costs_by_item[item].append(cost)
    quantile_rows = collect_rows(reports.approx_cost_quantiles(spark, data_dir))

    assert sorted(row[0] for row in quantile_rows) == sorted(costs_by_item)
    for item, line_count, *estimates in quantile_rows:
        costs = costs_by_item[item]
        assert line_count == len(costs)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in costs
            assert (
                sum(cost < estimate for cost in costs) <= (quantile + 0.01) * line_count
            )
            assert (
                sum(cost <= estimate for cost in costs)
                >= (quantile - 0.01) * line_count
            )


def test_distinct_item_estimates_are_within_tolerance_at_every_grouping_level(
    spark, tables, data_dir
):
    headers = tables[PURCHASE_HEADER]
    unit_month_by_header = {
        header_id: (unit, day.replace(day=1)) for header_id, unit, day in headers
    }
    items_by_group = defaultdict(list)
    for _, header_id, item, _, _ in tables[PURCHASE_LINE]:
        if header_id in unit_month_by_header:
            unit, month = unit_month_by_header[header_id]
            items_by_group["unit_month", unit, month].append(item)
            items_by_group["unit", unit, None].append(item)
            items_by_group["month", None, month].append(item)
            items_by_group["total", None, None].append(item)
    estimates = reports.approx_active_assortment(spark, data_dir).collect()

    assert len(estimates) == len(items_by_group)
    for row in estimates:
        items = items_by_group[row[:3]]
        assert row.line_count == len(items)
        assert row.item_estimate == pytest.approx(len(set(items)), rel=0.05)


def test_finds_all_frequent_items(spark, tables, data_dir):
    line_counts = Counter(line[2] for line in tables[PURCHASE_LINE])
    frequent_items = {
        item: count
        for item, count in line_counts.items()
        if count > 0.002 * line_counts.total()
    }
    assert len(frequent_items) > 10
    assert (
        dict(collect_rows(reports.approx_most_bought_items(spark, data_dir)))
        == frequent_items
    )
