"""Test that, with default settings, micro-batches prune state reads and clean up staging data."""

from __future__ import annotations

from datetime import timedelta

import pytest

from stockval import Ledger, Warehouse
from stockval.operators.components import connected_components
from stockval.operators.rows import prefilter_for_join
from stockval.plans.inputs import STOCKTAKE_DATE
from stockval.plans.streams import stream_fifo_revaluation
from stockval.schema import COUNT_FEED, HEADER_FEED, LINE_FEED, PURCHASE_LINE
from stockval.sources.layout import Layout
from stockval.sources.scratch import materialize, materialize_all, temporary_stages
from stockval.sources.warehouse import Replace
from stockval.streaming import feeds, valuation
from stockval.streaming.static import StaticLedger
from tests.compare import assert_matches_reference
from tests.reads import (
    ReadTrackingWarehouse,
    rows_scanned,
    count_staging_dirs,
    create_session_with_scratch_dir,
)
from tests.tables import append_file, write_tables
from tests.test_streams import build_forty_histories

pytestmark = pytest.mark.side_by_side

KEY_COUNT = 100_000


def numbered(spark, table, step=1):
    """Generate ``table`` rows for every ``step``-th key. Each key has one header, line and count."""
    guid_sql = "format_string('%08x-0000-0000-0000-000000000000', id)"
    business_date = (
        "2023-01-01" if "purchase_header_id" in table.columns else STOCKTAKE_DATE
    )
    overrides = {
        "purchase_header_id": guid_sql,
        "purchase_line_id": guid_sql,
        "unit_id": "id % 997",
        "business_date": f"'{business_date}'",
    }
    columns = (
        f"CAST({overrides.get(field.name, 'id')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return spark.range(0, KEY_COUNT, step, 2).selectExpr(*columns)


def make_stored_ledger(warehouse):
    return Ledger.from_reader(lambda table: numbered(warehouse.spark, table))


STREAMS = {
    "purchase_ingest": lambda w, read: feeds.purchase_ingest(
        w, read(HEADER_FEED), read(LINE_FEED)
    ),
    "unmatched_lines": lambda w, read: feeds.build_unmatched_line_alerts_job(
        w, read(HEADER_FEED), read(LINE_FEED), timedelta(hours=1)
    ),
    "count_valuation": lambda w, read: valuation.count_valuation(
        w, make_stored_ledger(w), read(COUNT_FEED)
    ),
    "last_prices": lambda w, read: valuation.last_prices(
        w, make_stored_ledger(w).headers, read(PURCHASE_LINE)
    ),
    "stocktake": lambda w, read: valuation.build_stocktake_revaluation_job(
        w,
        make_stored_ledger(w).headers,
        make_stored_ledger(w).inventory,
        read(PURCHASE_LINE),
        STOCKTAKE_DATE,
    ),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_100_keys_read_under_20_percent_of_state(spark, tmp_path, stream):
    warehouse = ReadTrackingWarehouse(spark, str(tmp_path))
    for step in (1, KEY_COUNT // 100):
        job = STREAMS[stream](warehouse, lambda table: numbered(spark, table, step))
        warehouse.reads.clear()
        changes = job.changes(job.prepare(job.rows) if job.prepare else job.rows)
        if step == 1:
            warehouse.commit(changes)
    assert 100 <= max(warehouse.rows_read().values()) < KEY_COUNT / 5


def test_100_requests_read_under_20_percent_of_ledger(spark, tmp_path):
    ledger = StaticLedger(make_stored_ledger(Warehouse(spark, str(tmp_path))))
    requests = numbered(spark, COUNT_FEED, KEY_COUNT // 100)
    ledger.near(requests)
    pruned_ledger = ledger.near(requests)
    for df in (pruned_ledger.purchases, pruned_ledger.inventory):
        assert df.count() == 100 and rows_scanned(df) < KEY_COUNT / 5


def test_lookups_match_across_key_counts_and_numeric_types(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.commit({"ids": Replace(spark.range(KEY_COUNT), Layout(["id"]))})
    for num_keys in (0, 1, 640, 700, 1_400, 16_000, 50_000):
        keys_df = spark.range(num_keys).selectExpr("int(id) AS id")
        pruned_df = warehouse.read("ids", near=keys_df)
        assert pruned_df.join(keys_df, "id").count() == num_keys
        assert num_keys > 640 or rows_scanned(pruned_df) <= 110 * num_keys


def test_large_key_list_still_skips_row_groups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.block.size", "8192")
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(KEY_COUNT).selectExpr("id % 100 AS unit", "id")
    warehouse.commit({"rows": Replace(df, Layout(["unit"]))})
    pruned_df = warehouse.read("rows", near=session.range(95, 2_000).toDF("unit"))
    assert (
        pruned_df.filter("unit >= 95").count() == 5_000
        and rows_scanned(pruned_df) < KEY_COUNT / 5
    )


def test_prefilter_with_million_keys_drops_nearly_all_unmatched_rows(spark):
    df = spark.range(2_000_000).selectExpr("id", "string(id % 7) AS name")
    filtered_df = prefilter_for_join(df, df.filter("id % 2 = 0"), ["id", "name"])
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert matches == 1_000_000 and false_positives < 2_500


def test_micro_batches_clean_up_staging_dirs(spark, tmp_path):
    tables = build_forty_histories().tables
    data_dir = write_tables(
        tmp_path / "data", {**tables, PURCHASE_LINE: tables[PURCHASE_LINE][::3]}
    )
    for offset in (1, 2):
        append_file(data_dir, PURCHASE_LINE, tables[PURCHASE_LINE][offset::3])
    costs = stream_fifo_revaluation(
        create_session_with_scratch_dir(spark, tmp_path), data_dir, files_per_batch=1
    )
    assert_matches_reference(costs, "stream_fifo_revaluation", data_dir)
    assert [path.name.partition("-")[0] for path in tmp_path.glob("stockval/*")] == [
        "warehouse"
    ]


def test_step_removes_only_its_own_staging_dirs(spark, tmp_path):
    edges = materialize(
        create_session_with_scratch_dir(spark, tmp_path)
        .range(12)
        .selectExpr("id", "id + 1 next")
    )
    components = connected_components(edges, links_per_task=5)
    with pytest.raises(InterruptedError), temporary_stages():
        materialize_all({"one": edges, "other": edges})
        raise InterruptedError
    assert count_staging_dirs(tmp_path) == 2
    assert components.filter("root = 0").count() == edges.count() == 12
