"""Test that the per-unit purchase store stays consistent with the ledger and prunes reads."""

from __future__ import annotations

from datetime import date

import pytest

from stockval import Warehouse, value_requests
from stockval.maintenance.loading import insert_rows
from stockval.maintenance.purchases import UNIT_PURCHASES, PurchaseStore
from stockval.operators.flows import assign_line_tiers
from stockval.plans import loading
from stockval.plans.incremental import store_purchases, unit_purchase_store
from stockval.plans.inputs import (
    STOCKTAKE_DATE,
    open_for_valuation,
    open_ledger,
    open_tables,
)
from stockval.plans.valuation import fifo_cost, fifo_cost_since_count
from stockval.schema import (
    COST_WORKLIST,
    HEADER_FEED,
    LINE_FEED,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    VALUATION_REQUEST,
)
from stockval.sources.warehouse import Replace
from tests.compare import assert_matches_reference, assert_same_rows, collect_rows
from tests.reads import rows_scanned
from tests.tables import (
    LedgerBuilder,
    append_file,
    frame,
    guid,
    received_at,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def validate_and_count_purchases(spark, root):
    """Assert that the purchase store is current and matches the ledger, then return its row count."""
    warehouse = Warehouse(spark, root)
    assert PurchaseStore(warehouse).is_current
    stored_df = warehouse.read(UNIT_PURCHASES)
    expected = collect_rows(
        open_ledger(spark, root).purchases.select(*stored_df.columns)
    )
    assert_same_rows(collect_rows(stored_df), expected)
    return len(expected)


def test_store_prunes_small_unit_reads_without_changing_costs(
    spark, sample_dir, tmp_path
):
    root, worklist = str(tmp_path), open_tables(spark, sample_dir)(COST_WORKLIST)
    store_purchases(spark, sample_dir, warehouse=root)
    worklist = spark.createDataFrame(worklist.toArrow())
    for job in (fifo_cost, fifo_cost_since_count):
        pruned_df, baseline_df = (
            job(spark, path, unit_id=5, worklist=worklist)
            for path in (root, sample_dir)
        )
        assert_same_rows(collect_rows(pruned_df), collect_rows(baseline_df))
        assert 0 < rows_scanned(pruned_df) < rows_scanned(baseline_df) / 10
        assert not any(PURCHASE_LINE.name in file for file in pruned_df.inputFiles())

    request_df = frame(spark, VALUATION_REQUEST, [(5, STOCKTAKE_DATE, 1)])
    result_df = value_requests(open_for_valuation(spark, root), request_df)
    assert 0 < rows_scanned(result_df) < rows_scanned(baseline_df) / 10

    early_rows_scanned, late_rows_scanned = (
        rows_scanned(fifo_cost(spark, root, count_date=day, worklist=worklist))
        for day in (date(2022, 8, 1), date(2024, 1, 1))
    )
    assert (
        early_rows_scanned < late_rows_scanned / 2
    ), "a large unit is pruned by date as well"


def test_purchase_is_stored_once_line_and_header_are_loaded(spark, tmp_path):
    def make_header(batch_id, header_id):
        return HEADER_FEED, (
            batch_id,
            batch_id,
            received_at(batch_id),
            guid(header_id),
            2,
            "2024-01-01",
        )

    def make_line(batch_id, line_id, header_id):
        return LINE_FEED, (
            batch_id,
            batch_id,
            received_at(batch_id),
            guid(line_id),
            guid(header_id),
            5,
            "-1",
            "0",
        )

    builder = LedgerBuilder()
    root = str(tmp_path / "ledger")
    builder.buy(5, date(2023, 1, 1), 1, 1)
    builder.line(guid(70), 5, 1, 1)
    data_dir = write_tables(tmp_path / "data", builder.tables)
    initial_files = set(store_purchases(spark, data_dir, warehouse=root).inputFiles())
    loads = [
        ([make_line(1, 11, 0), make_line(2, 12, 71), make_header(3, 72)], 2),
        (
            [
                make_header(4, 70),
                make_header(5, 71),
                make_line(6, 13, 72),
                make_header(7, 71),
                make_line(8, 11, 72),
            ],
            5,
        ),
    ]
    for rows, expected_count in loads:
        for feed, row in rows:
            append_file(data_dir, feed, [row])
        loading.append_purchases(spark, data_dir, warehouse=root)
        assert validate_and_count_purchases(spark, root) == expected_count
    assert initial_files < set(
        store_purchases(spark, data_dir, warehouse=root).inputFiles()
    )


def test_store_stays_consistent_after_interruptions_and_rerun(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    root = str(tmp_path)
    with stopped_at_commit(root, 3, published=False):
        unit_purchase_store(spark, awkward_dir, warehouse=root)
    initial_count = validate_and_count_purchases(spark, root)
    with stopped_at_commit(root, 1, published=True):
        unit_purchase_store(spark, awkward_dir, warehouse=root)
    assert validate_and_count_purchases(spark, root) > initial_count
    rerun_df = unit_purchase_store(spark, awkward_dir, warehouse=root)
    assert_matches_reference(rerun_df, "unit_purchase_store", awkward_dir)


def test_stale_store_is_not_used_until_rebuilt(spark, tiny_dir, tmp_path):
    root = str(tmp_path)
    worklist = open_tables(spark, tiny_dir)(COST_WORKLIST)
    initial_count = store_purchases(spark, tiny_dir, warehouse=root).count()
    live_lines = assign_line_tiers(open_ledger(spark, root), STOCKTAKE_DATE).filter(
        "tier = 'live'"
    )
    Warehouse(spark, root).commit(
        {PURCHASE_LINE.name: Replace(live_lines.drop("tier"))}
    )
    costs = fifo_cost(spark, root, worklist=worklist)
    assert not any(UNIT_PURCHASES in file for file in costs.inputFiles())
    assert_matches_reference(costs, "fifo_cost", tiny_dir)
    store_purchases(spark, tiny_dir, warehouse=root)
    assert validate_and_count_purchases(spark, root) < initial_count
