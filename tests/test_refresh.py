"""Tests that loads read only new files and refreshes revalue only the affected counts."""

from __future__ import annotations

import os
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockval import Warehouse
from stockval.maintenance import refresh
from stockval.maintenance.loading import QUARANTINE, create_missing_tables, insert_rows
from stockval.maintenance.recounts import COUNT_SOURCES, upsert_counts
from stockval.plans import loading
from stockval.plans.incremental import incremental_ledger_refresh, refresh_ledger
from stockval.schema import (
    COUNT_FEED,
    FEEDS,
    HEADER_FEED,
    INVENTORY,
    LEDGER_TABLES,
    LINE_FEED,
)
from stockval.sources.deliveries import discover_new_files
from tests.compare import assert_matches_reference, assert_same_rows, collect_rows
from tests.reads import (
    ReadTrackingWarehouse,
    count_staging_dirs,
    create_session_with_scratch_dir,
)
from tests.tables import (
    LedgerBuilder,
    to_arrow_table,
    append_file,
    frame,
    guid,
    received_at,
    write_tables,
)
from tests.test_lookups import KEY_COUNT, numbered

pytestmark = pytest.mark.side_by_side

JUNE, JULY = date(2023, 6, 1), date(2023, 7, 1)


def make_count_sheet_row(feed_id, item, count_date=JUNE, quantity="5", cost="2"):
    return (
        feed_id,
        feed_id,
        received_at(feed_id),
        1,
        str(count_date),
        item,
        quantity,
        cost,
    )


def corrupt_feed_files(data_dir, feeds):
    """Deliberately zero out the feed files for the test, preserving their sizes and timestamps."""
    for file in (
        file
        for feed in feeds
        for file in Path(data_dir, f"{feed.name}.parquet").iterdir()
    ):
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_second_load_reads_only_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {COUNT_FEED: [make_count_sheet_row(1, item=1)]}
    )
    load = partial(
        loading.append_counts, spark, data_dir, warehouse=f"{tmp_path}/ledger"
    )
    assert load().count() == 1
    corrupt_feed_files(data_dir, [COUNT_FEED])
    append_file(
        data_dir,
        COUNT_FEED,
        [make_count_sheet_row(1, item=1), make_count_sheet_row(2, item=2)],
    )
    assert sorted(row.item_id for row in load().collect()) == [1, 2]
    assert Warehouse(spark, f"{tmp_path}/ledger").read(QUARANTINE).isEmpty()


def test_file_discovery_handles_special_names_and_rewritten_files(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/ledger")
    feed_dir = tmp_path / "count_feed.parquet"
    with pytest.raises(FileNotFoundError, match="holds none of"):
        discover_new_files(warehouse, str(tmp_path), FEEDS)

    def consume_new_item_ids():
        delivery = discover_new_files(warehouse, str(tmp_path), FEEDS)
        warehouse.commit(delivery.receipt)
        assert delivery.rows[LINE_FEED].isEmpty()
        return sorted(row.item_id for row in delivery.rows[COUNT_FEED].collect())

    (feed_dir / "day=1").mkdir(parents=True)
    for item, name in enumerate(
        ["plain", "day=1/a [b] {c,d} 5%*", "_unfinished", ".hidden"]
    ):
        pq.write_table(
            to_arrow_table(COUNT_FEED, [make_count_sheet_row(item, item)]),
            feed_dir / name,
        )
    assert (consume_new_item_ids(), consume_new_item_ids()) == ([0, 1], [])
    pq.write_table(
        to_arrow_table(
            COUNT_FEED, [make_count_sheet_row(0, 0), make_count_sheet_row(9, 9)]
        ),
        feed_dir / "plain",
    )
    assert consume_new_item_ids() == [0, 9]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_late_rows_revalue_only_affected_counts(spark, tmp_path, broadcast_limit):
    builder = LedgerBuilder()
    root = f"{tmp_path}/ledger"
    for item in (1, 3, 4):
        builder.buy(item, date(2023, 5, 1), 10, 4)
    builder.line(guid(70), 2, 10, 6)
    for item, quantity in {1: 10, 2: 10, 3: 20, 4: 10, 5: 1}.items():
        builder.count(item, JULY, quantity)
    data_dir = write_tables(tmp_path / "data", builder.tables)
    landing_dir = tmp_path / "inbox"
    (landing_dir / "line_feed.parquet").mkdir(parents=True)
    session = create_session_with_scratch_dir(spark, tmp_path)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def run_refresh():
        changes_df = refresh_ledger(
            session, data_dir, feeds=str(landing_dir), warehouse=root
        )
        return sorted(
            collect_rows(changes_df.select("run", "item_id", "count_date", "fifo"))
        )

    assert run_refresh() == [
        (0, n + 1, JULY, cost) for n, cost in enumerate([4, None, None, 4, None])
    ]
    append_file(
        landing_dir,
        LINE_FEED,
        [(1, 1, received_at(1), guid(10**7), guid(0), 1, "5", "8")],
    )
    append_file(
        landing_dir,
        LINE_FEED,
        [(2, 2, received_at(2), guid(12), guid(0), 4, "5", "99")],
    )
    append_file(
        landing_dir, HEADER_FEED, [(3, 3, received_at(3), guid(70), 1, "2023-05-02")]
    )
    append_file(
        landing_dir,
        COUNT_FEED,
        [
            make_count_sheet_row(1, 3, quantity="10"),
            make_count_sheet_row(2, 5),
            make_count_sheet_row(3, 1, JULY),
        ],
    )
    assert run_refresh() == [
        (1, 1, JULY, 6),
        (1, 2, JULY, 6),
        (1, 3, JUNE, 4),
        (1, 3, JULY, 3),
        (1, 5, JUNE, None),
    ]
    quarantine_df = (
        Warehouse(spark, root)
        .read(QUARANTINE)
        .select("feed_id", "reason", "raw_row.item_id")
    )
    assert collect_rows(quarantine_df) == [(3, "stored_key", "1")]

    corrupt_feed_files(landing_dir, FEEDS)
    commits = sorted(Path(root, "commits").iterdir())
    assert run_refresh() == [] and sorted(Path(root, "commits").iterdir()) == commits
    assert count_staging_dirs(tmp_path) == 0


def test_recount_revalues_later_count_that_uses_it_as_top_up(
    spark, tmp_path, stopped_at_commit
):
    builder = LedgerBuilder()
    root = f"{tmp_path}/ledger"
    for item in (1, 2, 3):
        builder.buy(item, date(2023, 5, 1), 10, 4)
        builder.count(item, JUNE, 10, 2)
        builder.count(item, JULY, 20)
    count_rows = [
        make_count_sheet_row(1, 1, quantity="10", cost="8"),
        make_count_sheet_row(2, 2, JULY, "30", "0"),
        make_count_sheet_row(3, 3, "?"),
    ]
    line_rows = [(3, 3, received_at(3), "no id", guid(0), 1, "5", "8")]
    data_dir = write_tables(
        tmp_path / "data",
        {**builder.tables, COUNT_FEED: count_rows, LINE_FEED: line_rows},
    )
    run = partial(refresh_ledger, spark, data_dir, recounts=True, warehouse=root)
    with stopped_at_commit(root, 4, published=False):
        run()
    assert sorted(collect_rows(run())) == [
        (1, 1, JULY, 1, 20, 6),
        (1, 1, JULY, 2, 30, 3),
    ]
    quarantine_df = Warehouse(spark, root).read(QUARANTINE).select("feed", "feed_id")
    assert sorted(collect_rows(quarantine_df)) == [("count_feed", 3), ("line_feed", 3)]


def test_upsert_ignores_late_arriving_stale_recounts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    builder = LedgerBuilder()
    builder.count(1, JUNE, 5, 2)
    create_missing_tables(warehouse, [INVENTORY], builder.ledger(spark).tables.get)

    def upsert_rows(*rows):
        changes_df = upsert_counts(warehouse, frame(spark, COUNT_FEED, rows))
        return sorted(collect_rows(changes_df.select("item_id", "quantity", "action")))

    def with_received_at(hour, row):
        return (*row[:2], received_at(hour), *row[3:])

    initial_rows = [
        make_count_sheet_row(5, 1),
        make_count_sheet_row(6, 2),
        make_count_sheet_row(7, 3),
    ]
    assert upsert_rows(*initial_rows) == [(2, 5, "inserted"), (3, 5, "inserted")]
    stale_rows = [
        make_count_sheet_row(1, 1, quantity="9"),
        with_received_at(2, make_count_sheet_row(8, 2, quantity="9")),
    ]
    assert upsert_rows(
        *stale_rows, with_received_at(7, make_count_sheet_row(9, 3, quantity="9"))
    ) == [(3, 9, "updated")]
    assert upsert_rows(*initial_rows) == []


def test_small_recount_prunes_reads_of_counts_and_count_sources(spark, tmp_path):
    warehouse = ReadTrackingWarehouse(spark, str(tmp_path))
    create_missing_tables(
        warehouse, [INVENTORY], partial(numbered, spark), refresh.LEDGER_LAYOUTS
    )
    upsert_counts(warehouse, numbered(spark, COUNT_FEED))
    assert warehouse.read(COUNT_SOURCES).count() == KEY_COUNT

    warehouse.reads.clear()
    assert (
        upsert_counts(
            warehouse, frame(spark, COUNT_FEED, [make_count_sheet_row(1, item=1)])
        ).count()
        == 1
    )
    assert max(warehouse.rows_read().values()) < KEY_COUNT / 25


def test_backlog_refresh_resumes_after_interruptions(
    spark, awkward_dir, tmp_path, stopped_at_commit
):
    run = partial(
        incremental_ledger_refresh, spark, awkward_dir, warehouse=str(tmp_path)
    )
    for commit, published in [(4, True), (1, False)]:
        with stopped_at_commit(str(tmp_path), commit, published=published):
            run()
    changes_df = run()
    assert_matches_reference(changes_df, "incremental_ledger_refresh", awkward_dir)
    latest_by_key = {
        row[1:4]: row[1:] for row in collect_rows(changes_df.orderBy("run"))
    }
    current_df = Warehouse(spark, str(tmp_path)).read(refresh.CURRENT_VALUATION)
    assert_same_rows(collect_rows(current_df), latest_by_key.values())


def test_batch_is_assigned_to_month_of_last_row_even_after_empty_month(spark, tmp_path):
    march_start_hour = (31 + 29) * 24
    batch_hours = [(1, 0), (1, march_start_hour), (2, march_start_hour - 0.001)]
    rows = [
        (n, batch, received_at(hour), *make_count_sheet_row(n, n)[3:])
        for n, (batch, hour) in enumerate(batch_hours)
    ]
    changes_df = incremental_ledger_refresh(
        spark, write_tables(tmp_path, {COUNT_FEED: rows})
    )
    assert sorted(collect_rows(changes_df.select("item_id", "run"))) == [
        (0, 3),
        (1, 3),
        (2, 2),
    ]


def test_small_refresh_prunes_reads_of_every_table(spark, tmp_path):
    warehouse = ReadTrackingWarehouse(spark, f"{tmp_path}/ledger")
    create_missing_tables(
        warehouse, LEDGER_TABLES, partial(numbered, spark), refresh.LEDGER_LAYOUTS
    )
    (tmp_path / "line_feed.parquet").mkdir()
    refresh.refresh(warehouse, discover_new_files(warehouse, str(tmp_path), FEEDS))

    warehouse.reads.clear()
    append_file(
        tmp_path, HEADER_FEED, [(1, 1, received_at(1), guid(1), 1, "2023-05-02")]
    )
    append_file(
        tmp_path, LINE_FEED, [(1, 1, received_at(1), guid(11), guid(1), 1, "5", "8")]
    )
    append_file(tmp_path, COUNT_FEED, [make_count_sheet_row(1, item=998)])
    changes_df = refresh.refresh(
        warehouse, discover_new_files(warehouse, str(tmp_path), FEEDS)
    )
    assert sorted(collect_rows(changes_df.select("item_id", "fifo"))) == [
        (1, 8),
        (998, 998),
    ]
    del warehouse.reads[refresh.VALUATION_CHANGES]
    assert max(warehouse.rows_read().values()) < KEY_COUNT / 25
