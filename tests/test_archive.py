"""Test that archived lines keep their IDs, count toward stored costs, and are restored as needed."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from stockval import Warehouse
from stockval.maintenance.loading import QUARANTINE, insert_rows
from stockval.maintenance.purchases import ARCHIVED_PURCHASES, UNIT_PURCHASES
from stockval.plans import loading
from stockval.plans.incremental import refresh_ledger, store_purchases
from stockval.plans.inputs import STOCKTAKE_DATE, open_tables
from stockval.plans.valuation import fifo_cost
from stockval.schema import (
    COST_WORKLIST,
    COUNT_FEED,
    LINE_ARCHIVE,
    LINE_FEED,
    PURCHASE_LINE,
)
from tests.compare import assert_matches_reference, collect_rows
from tests.reads import rows_scanned
from tests.tables import (
    LedgerBuilder,
    append_file,
    frame,
    guid,
    received_at,
    write_tables,
)
from tests.test_purchase_store import validate_and_count_purchases

pytestmark = pytest.mark.side_by_side

FEBRUARY = date(2023, 2, 1)
OLDEST_LINE = guid(10**6)
MIDDLE_LINE = guid(10**6 + 1)
LATE_RETURN = (1, 1, received_at(1), guid(10**7), guid(2), 1, "-5", "6")


@pytest.fixture(scope="module")
def three_layers():
    """Build three cost layers of ten units each, priced at 2, 4 and 6.

    The February count is valued from the first layer and the stocktake from the last.
    """
    builder = LedgerBuilder()
    for month in (1, 3, 5):
        builder.buy(1, date(2023, month, 1), 10, month + 1)
    builder.count(1, FEBRUARY, 10)
    builder.count(1, STOCKTAKE_DATE, 10)
    return {**builder.tables, COST_WORKLIST: [(1,)]}


def create_archived_warehouse(spark, tmp_path, tables):
    data_dir = write_tables(tmp_path / "data", tables)
    root = str(tmp_path / "ledger")
    loading.archive_spent_layers(spark, data_dir, warehouse=root)
    return data_dir, root


def test_archived_id_is_rejected_as_duplicate_key(spark, tmp_path, three_layers):
    duplicate = (1, 1, received_at(1), OLDEST_LINE, guid(2), 1, "10", "2")
    data_dir, root = create_archived_warehouse(
        spark, tmp_path, {**three_layers, LINE_FEED: [duplicate]}
    )
    assert loading.append_purchases(spark, data_dir, warehouse=root).count() == 1
    warehouse = Warehouse(spark, root)
    assert collect_rows(warehouse.read(QUARANTINE).select("reason")) == [
        ("stored_key",)
    ]
    with pytest.raises(ValueError, match="2 that repeat a key"):
        insert_rows(warehouse, {PURCHASE_LINE: warehouse.read(LINE_ARCHIVE)})


def test_stored_costs_include_archived_lines(spark, tmp_path, three_layers):
    data_dir, root = create_archived_warehouse(
        spark, tmp_path, {**three_layers, LINE_FEED: [LATE_RETURN]}
    )
    restated_df = loading.backdated_restatement(spark, data_dir, warehouse=root)
    assert collect_rows(restated_df) == [(1, STOCKTAKE_DATE, 1, 6, 5)]
    writeback_df = loading.count_cost_writeback(spark, data_dir, warehouse=root)
    assert dict(collect_rows(writeback_df.select("business_date", "cost"))) == {
        FEBRUARY: 2,
        STOCKTAKE_DATE: 5,
    }
    assert collect_rows(
        loading.opening_counts(spark, data_dir, warehouse=root).select("cost")
    ) == [(2,)]


def test_archiving_causes_no_restatements_on_refresh(spark, tmp_path, three_layers):
    data_dir = write_tables(tmp_path / "data", three_layers)
    root = str(tmp_path / "ledger")
    (tmp_path / "line_feed.parquet").mkdir()
    run_refresh = partial(
        refresh_ledger, spark, data_dir, feeds=str(tmp_path), warehouse=root
    )
    run_refresh()
    loading.archive_spent_layers(spark, data_dir, warehouse=root)
    append_file(tmp_path, LINE_FEED, [LATE_RETURN])
    assert collect_rows(run_refresh().select("count_date", "fifo")) == [
        (STOCKTAKE_DATE, 5)
    ]


def test_restores_only_lines_needed_for_valuation(spark, tmp_path, three_layers):
    recount = (1, 1, received_at(1), 1, str(STOCKTAKE_DATE), 1, "20", "0")
    data_dir, root = create_archived_warehouse(
        spark, tmp_path, {**three_layers, COUNT_FEED: [recount]}
    )
    assert store_purchases(spark, data_dir, warehouse=root).count() == 1

    def restore_and_collect_ids(**options):
        restored_df = loading.restore_archived_layers(spark, root, **options)
        return [row.purchase_line_id for row in restored_df.collect()]

    assert restore_and_collect_ids() == []
    loading.upsert_recounts(spark, data_dir, warehouse=root)
    assert (
        restore_and_collect_ids() == [MIDDLE_LINE]
        and validate_and_count_purchases(spark, root) == 2
    )
    assert collect_rows(
        fifo_cost(spark, root, worklist=frame(spark, COST_WORKLIST, [(1,)]))
    ) == [(1, 5)]
    assert restore_and_collect_ids(cutoff=FEBRUARY) == [OLDEST_LINE]
    assert Warehouse(spark, root).read(ARCHIVED_PURCHASES).isEmpty()


def test_restore_without_archive_is_noop(spark, tiny_dir, tmp_path):
    assert loading.restore_archived_layers(
        spark, tiny_dir, warehouse=str(tmp_path)
    ).isEmpty()
    assert not Warehouse(spark, str(tmp_path)).exists


def test_archiving_preserves_purchase_store_and_id_lookups(spark, sample_dir, tmp_path):
    root = str(tmp_path)
    worklist = open_tables(spark, sample_dir)(COST_WORKLIST)
    initial_count = store_purchases(spark, sample_dir, warehouse=root).count()
    loading.archive_spent_layers(spark, sample_dir, warehouse=root)
    warehouse = Warehouse(spark, root)
    assert (
        validate_and_count_purchases(spark, root)
        + warehouse.read(ARCHIVED_PURCHASES).count()
        == initial_count
    )

    costs_df = fifo_cost(spark, root, worklist=worklist)
    assert any(UNIT_PURCHASES in file for file in costs_df.inputFiles())
    assert_matches_reference(costs_df, "fifo_cost", sample_dir)
    for table in (PURCHASE_LINE, LINE_ARCHIVE):
        lines_df = warehouse.read(table)
        assert (
            0
            < rows_scanned(warehouse.read(table, near=lines_df.limit(1)))
            <= 2000
            < lines_df.count()
        )


def test_restore_resumes_after_interruption(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    run_pipeline = partial(
        loading.archive_load_and_restore, spark, awkward_dir, warehouse=str(tmp_path)
    )
    with stopped_at_commit(str(tmp_path), 4, published=False):
        run_pipeline()
    tiers_df = run_pipeline()
    assert_matches_reference(tiers_df, "archive_load_and_restore", awkward_dir)
    assert {row.tier for row in tiers_df.collect()} == {"live", "archive", "restored"}
