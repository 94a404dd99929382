"""Test the warehouse state written by the loading jobs, including after interruptions and reruns."""

from __future__ import annotations

from datetime import date

import pytest

from stockval import Ledger, Warehouse, value_counts
from stockval.maintenance.closing import COUNT_COSTS, RESTATED_COSTS
from stockval.maintenance.loading import BATCH_LOG, QUARANTINE, insert_rows
from stockval.plans import loading, valuation
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger
from stockval.schema import (
    COUNT_FEED,
    COUNT_KEY,
    HEADER_FEED,
    INVENTORY,
    LINE_FEED,
    PURCHASE_HEADER,
    STORED_TABLES,
    WORKLIST_FEED,
)
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)
from tests.tables import LedgerBuilder, append_file, guid, received_at, write_tables

pytestmark = pytest.mark.side_by_side


def read_quarantine(spark, root):
    rows = Warehouse(spark, root).read(QUARANTINE).collect()
    return sorted(
        (row.feed, row.feed_id, row.reason, row.failing_columns) for row in rows
    )


def test_rejected_batches_are_fully_quarantined_exactly_once(spark, tmp_path):
    def make_line(feed_id, batch_id, line_id, header_id, quantity="1"):
        return (
            feed_id,
            batch_id,
            received_at(feed_id),
            guid(line_id),
            guid(header_id),
            5,
            quantity,
            "2",
        )

    headers = [
        (batch_id, batch_id, received_at(0), guid(batch_id), 1, "2024-01-01")
        for batch_id in (1, 2)
    ]
    # The quantity with a decimal comma is a synthetic, deliberately malformed value.
    lines = [
        make_line(1, 1, 11, 1),
        make_line(1, 1, 11, 1),
        make_line(2, 2, 12, 2, "1,5"),
        make_line(3, 3, 11, 1),
    ]
    data_dir = write_tables(tmp_path / "data", {HEADER_FEED: headers, LINE_FEED: lines})
    root = str(tmp_path / "warehouse")
    expected_purchases = [(guid(11), guid(1), 1, date(2024, 1, 1), 5, 1, 2)]
    expected_quarantine = [
        ("header_feed", 2, "malformed", ""),
        ("line_feed", 2, "malformed", "quantity"),
        ("line_feed", 3, "earlier_batch", ""),
    ]
    for _ in range(2):
        assert (
            collect_rows(loading.append_purchases(spark, data_dir, warehouse=root))
            == expected_purchases
        )
        assert read_quarantine(spark, root) == expected_quarantine
    malformed_row = (
        Warehouse(spark, root).read(QUARANTINE).filter("failing_columns != ''").first()
    )
    assert malformed_row.raw_row["quantity"] == "1,5"

    append_file(data_dir, LINE_FEED, [make_line(4, 2, 13, 2)])
    assert (
        collect_rows(loading.append_purchases(spark, data_dir, warehouse=root))
        == expected_purchases
    )
    assert read_quarantine(spark, root) == [
        *expected_quarantine,
        ("line_feed", 4, "malformed", ""),
    ]


def make_split_batch():
    first_part = {
        WORKLIST_FEED: [(5,)],
        HEADER_FEED: [(1, 1, received_at(0), guid(9), 1, "2024-01-01")],
        LINE_FEED: [(1, 1, received_at(0), guid(11), guid(9), 5, "4", "2")],
        COUNT_FEED: [(1, 1, received_at(0), 1, "2024-01-02", 5, "8", "0")],
    }
    second_part = {
        LINE_FEED: [(2, 1, received_at(50), guid(12), guid(9), 5, "4", "6")],
        COUNT_FEED: [(2, 1, received_at(50), 1, "2024-01-03", 5, "4", "0")],
    }
    return first_part, second_part


@pytest.mark.parametrize("job", ["append_purchases", "append_counts", "load_and_value"])
def test_split_batch_load_matches_single_load(spark, tmp_path, job):
    run_job, (first_part, second_part) = getattr(loading, job), make_split_batch()
    data_dir = write_tables(tmp_path / "data", first_part)
    run_job(spark, data_dir, warehouse=f"{tmp_path}/parts")
    write_tables(tmp_path / "data", second_part)
    results = [
        collect_rows(run_job(spark, data_dir, warehouse=f"{tmp_path}/{name}"))
        for name in ("parts", "whole")
    ]
    assert_same_rows(*results)
    assert len(results[0]) == 2

    split_warehouse, single_warehouse = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("parts", "whole")
    )
    for table in (table for table in STORED_TABLES if table.name in single_warehouse):
        assert_same_rows(
            collect_rows(split_warehouse.read(table)),
            collect_rows(single_warehouse.read(table)),
        )
    assert read_quarantine(spark, split_warehouse.root) == []
    assert split_warehouse.read(BATCH_LOG).filter("verdict != 'accepted'").isEmpty()


def test_late_malformed_row_rejects_rest_of_batch_and_keeps_loaded_rows(
    spark, tmp_path
):
    def make_count(row_id, quantity="1"):
        return (row_id, 1, received_at(row_id), 1, "2024-01-01", row_id, quantity, "2")

    root = str(tmp_path / "warehouse")
    batch_parts = (
        [make_count(1)],
        [make_count(1), make_count(2), make_count(3, None)],
        [make_count(4)],
    )
    for part_index, rows in enumerate(batch_parts):
        data_dir = write_tables(tmp_path / str(part_index), {COUNT_FEED: rows})
        stored_df = loading.append_counts(spark, data_dir, warehouse=root)
        assert collect_rows(stored_df.select("item_id")) == [(1,)]
    assert [row[1:3] for row in read_quarantine(spark, root)] == [
        (n, "malformed") for n in (2, 3, 4)
    ]


@pytest.mark.parametrize("published", [None, False, True])
def test_written_back_costs_do_not_affect_rerun(
    spark, tmp_path, stopped_at_commit, published
):
    builder = LedgerBuilder()
    root = str(tmp_path / "warehouse")
    builder.buy(1, date(2024, 1, 2), 10, 0)
    for day, quantity, cost in [(1, 10, 8), (3, 20, 0), (4, 20, 0)]:
        builder.count(1, date(2024, 1, day), quantity, cost)
    data_dir = write_tables(tmp_path / "data", builder.tables)
    if published is None:
        loading.count_cost_writeback(spark, data_dir, warehouse=root)
    else:
        with stopped_at_commit(root, 2, published=published):
            loading.count_cost_writeback(spark, data_dir, warehouse=root)
    counts = loading.count_cost_writeback(spark, data_dir, warehouse=root).orderBy(
        "business_date"
    )
    assert collect_rows(counts.select("cost", "updated")) == [
        (8, False),
        (4, True),
        (0, False),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_restatement_includes_upserted_recounts(spark, tmp_path, broadcast_limit):
    session = spark.newSession()
    builder = LedgerBuilder()
    root = str(tmp_path / "warehouse")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    first_part, second_part = make_split_batch()
    day, next_day = date(2024, 1, 2), date(2024, 1, 3)
    builder.buy(9, date(2023, 1, 1), 10, 1)
    builder.buy(9, date(2023, 1, 2), 10, 3)
    builder.count(9, day, 10)
    builder.count(5, day, 4)
    recounts = [
        (n, n, received_at(n), 1, str(d), 9, "20", "0")
        for n, d in enumerate([day, next_day])
    ]
    data_dir = write_tables(
        tmp_path / "data", {**first_part, **builder.tables, COUNT_FEED: recounts}
    )

    def run_restatement():
        return collect_rows(
            loading.backdated_restatement(session, data_dir, warehouse=root)
        )

    assert run_restatement() == [(1, day, 5, None, 2)]
    loading.upsert_recounts(session, data_dir, warehouse=root)
    append_file(data_dir, LINE_FEED, second_part[LINE_FEED])
    assert run_restatement() == [(1, day, 5, 2, 6)]
    stored_costs = collect_rows(Warehouse(session, root).read(COUNT_COSTS))
    assert_same_rows(
        stored_costs, [(1, day, 5, 6), (1, day, 9, 2), (1, next_day, 9, 2)]
    )


def test_load_and_value_resumes_after_interruptions(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    root = str(tmp_path)
    with stopped_at_commit(root, 2, published=False):
        loading.load_and_value(spark, awkward_dir, warehouse=root)
    source_ledger = open_ledger(spark, awkward_dir)
    assert (
        Ledger.from_reader(Warehouse(spark, root).read).lines.count()
        == source_ledger.lines.count()
    )
    with stopped_at_commit(root, 2, published=True):
        loading.load_and_value(spark, awkward_dir, warehouse=root)

    result = loading.load_and_value(spark, awkward_dir, warehouse=root)
    assert_matches_reference(result, "load_and_value", awkward_dir)
    assert_matches_reference(
        Warehouse(spark, root).read("cost_worklist"), "merge_worklist", awkward_dir
    )
    assert_matches_reference(
        Warehouse(spark, root).read("inventory"), "append_counts", awkward_dir
    )


def test_restated_costs_match_full_recomputation(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    root = str(tmp_path)
    for commit_number, published in [(2, True), (1, False)]:
        with stopped_at_commit(root, commit_number, published=published):
            loading.backdated_restatement(spark, awkward_dir, warehouse=root)
    restated_df = loading.backdated_restatement(spark, awkward_dir, warehouse=root)
    assert_matches_reference(restated_df, "backdated_restatement", awkward_dir)
    assert loading.backdated_restatement(spark, awkward_dir, warehouse=root).isEmpty()

    warehouse = Warehouse(spark, root)
    assert_matches_reference(
        warehouse.read(RESTATED_COSTS), "backdated_restatement", awkward_dir
    )
    recomputed_df = value_counts(open_ledger(spark, awkward_dir, warehouse)).select(
        *COUNT_KEY, "fifo"
    )
    assert_same_rows(
        collect_rows(warehouse.read(COUNT_COSTS)), collect_rows(recomputed_df)
    )


def test_upsert_recounts_is_idempotent(spark, tmp_path):
    builder = LedgerBuilder()
    builder.count(5, date(2024, 1, 1), 10, 1)
    builder.tables[COUNT_FEED] = [
        (1, 1, received_at(9), 1, "2024-01-01", 5, "12", "1"),
        (2, 2, received_at(3), 1, "2024-01-01", 5, "11", "1"),
        (3, 3, received_at(10), 1, "2024-01-01", 5, None, "1"),
    ]
    data_dir = write_tables(tmp_path / "data", builder.tables)
    root = str(tmp_path / "warehouse")
    for action in ("updated", "unchanged"):
        merged_df = loading.upsert_recounts(spark, data_dir, warehouse=root)
        assert collect_rows(merged_df) == [(1, date(2024, 1, 1), 5, 12, 1, action)]
        assert read_quarantine(spark, root) == [
            ("count_feed", 3, "malformed", "quantity")
        ]


def test_every_feed_row_is_staged_or_quarantined(spark, awkward_dir, tmp_path):
    conformed = loading.conform_feeds(
        spark, awkward_dir, warehouse=str(tmp_path)
    ).collect()
    quarantined_keys = [row[:2] for row in read_quarantine(spark, str(tmp_path))]
    assert_same_rows(
        quarantined_keys, [row[:2] for row in conformed if not row.well_formed]
    )
    staged_df = Warehouse(spark, str(tmp_path)).read("staged_purchase_line")
    valid_lines = [
        row for row in conformed if row.well_formed and row.feed == "line_feed"
    ]
    expected = [(row.feed_id, row.cost) for row in valid_lines]
    assert_same_rows(collect_rows(staged_df.select("feed_id", "cost")), expected)


def test_archiving_leaves_current_valuations_unchanged(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    root = str(tmp_path)
    with stopped_at_commit(root, 1, published=True):
        loading.archive_spent_layers(spark, awkward_dir, warehouse=root)
    tiers = loading.archive_spent_layers(spark, awkward_dir, warehouse=root)
    assert_matches_reference(tiers, "archive_spent_layers", awkward_dir)
    assert not tiers.filter("tier = 'archive'").isEmpty()

    live_valuations = value_counts(
        open_ledger(spark, awkward_dir, Warehouse(spark, root))
    )
    columns = (*COUNT_KEY, "base_quantity", "method", "fifo", "stock_value")
    _, full_valuations = run_reference_sql("count_valuation", awkward_dir)
    assert_same_rows(
        collect_rows(
            live_valuations.filter(f"count_date >= '{STOCKTAKE_DATE}'").select(*columns)
        ),
        [row for row in full_valuations if row[1] >= STOCKTAKE_DATE],
    )


def test_opening_counts_are_stored_once(spark, awkward_dir, tmp_path):
    inserted_rows = collect_rows(
        loading.opening_counts(spark, awkward_dir, warehouse=str(tmp_path))
    )
    assert loading.opening_counts(spark, awkward_dir, warehouse=str(tmp_path)).isEmpty()
    stored_df = Warehouse(spark, str(tmp_path)).read(INVENTORY)
    assert stored_df.count() == open_ledger(spark, awkward_dir).inventory.count() + len(
        inserted_rows
    )


def test_rerun_overwrites_results(spark, tiny_dir, tmp_path):
    valuation.fifo_cost_batch(spark, tiny_dir, warehouse=str(tmp_path))
    rerun_df = valuation.fifo_cost_batch(spark, tiny_dir, warehouse=str(tmp_path))
    assert_matches_reference(rerun_df, "fifo_cost_batch", tiny_dir)
