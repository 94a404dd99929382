"""Check what ledger maintenance jobs shuffle and write, since small inputs hide those costs."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from stockval import Warehouse, value_counts
from stockval.cli import JOBS
from stockval.maintenance import closing, refresh
from stockval.operators.feeds import conform, conform_stored
from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.layers import prune_old_purchases
from stockval.operators.lookups import get_counts_as_of
from stockval.operators.ordered import SLICE_ROWS_SETTING
from stockval.plans.incremental import refresh_ledger
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger
from stockval.schema import (
    COUNT_FEED,
    LINE_ARCHIVE,
    LINE_FEED,
    PURCHASE_HEADER,
    PURCHASE_LINE,
)
from stockval.sources.warehouse import Replace
from tests.compare import assert_matches_reference, assert_same_rows, collect_rows
from tests.tables import LedgerBuilder, frame, guid, received_at, write_tables

FEBRUARY, APRIL, JUNE, AUGUST = (date(2023, month, 1) for month in (2, 4, 6, 8))
STRING_LINE_ID_COLUMN = ("purchase_line_id", "string")
# A line backdated to July for item 1, and a line dated after all inventory counts for item 2.
LATE_LINES = [
    (1, 1, received_at(1), guid(10**7), guid(3), 1, "5", "9"),
    (2, 2, received_at(2), guid(10**7 + 1), guid(9), 2, "5", "9"),
]


@pytest.fixture(scope="module")
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


def get_shuffle_schemas(df):
    """Return the column names and types of each shuffle exchange in the query plan."""
    schemas = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        node_name, children = plan.nodeName(), plan.children()
        if node_name == "AdaptiveSparkPlan":
            stack.append(plan.initialPlan())
        if node_name == "Exchange":
            fields = plan.schema().fields()
            schemas.append(
                {(field.name(), field.dataType().typeName()) for field in fields}
            )
        stack.extend(children.apply(i) for i in range(children.size()))
    return schemas


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def spy_on_valuations(monkeypatch, module):
    """Record the purchased item ids and item 1's count dates for each valuation ``module`` runs."""
    calls = []

    def record_and_value(ledger):
        item_ids = {row.item_id for row in ledger.purchases.collect()}
        count_dates = {
            row.business_date
            for row in ledger.inventory.filter("item_id = 1").collect()
        }
        calls.append((item_ids, count_dates))
        return value_counts(ledger)

    monkeypatch.setattr(module, "value_counts", record_and_value)
    return calls


def write_two_item_histories(data_dir, feeds):
    """Write two items, purchased in odd months (cost = month number) and counted in even months."""
    builder = LedgerBuilder()
    for item_id in (1, 2):
        for month in (1, 3, 5, 7, 9):
            builder.buy(item_id, date(2023, month, 1), 10, month)
        for count_date in (FEBRUARY, APRIL, JUNE, AUGUST):
            builder.count(item_id, count_date, 10)
    return write_tables(data_dir, {**builder.tables, **feeds})


def test_ids_round_trip_and_guids_encode_to_16_bytes(spark):
    ids = [
        guid(1),
        guid(1).upper(),
        f"{guid(1)}\n",
        guid(1).replace("-", ""),
        "x" * 16,
        "é",
        "",
    ]
    rows = [(line_id,) for line_id in (*ids, None)]
    encoded_df = encode_ids(spark.createDataFrame(rows, "purchase_line_id string"))
    assert_same_rows(collect_rows(decode_ids(encoded_df)), rows)
    assert collect_rows(
        decode_ids(encoded_df.filter("length(purchase_line_id) = 16"))
    ) == [(guid(1),)]


def test_refresh_revalues_only_counts_after_new_line(spark, tmp_path, monkeypatch):
    calls = spy_on_valuations(monkeypatch, refresh)
    changes_df = refresh_ledger(
        spark, write_two_item_histories(tmp_path, {LINE_FEED: LATE_LINES})
    )
    assert collect_rows(changes_df.filter("run = 1")) == [(1, 1, AUGUST, 1, 10, 8)]
    assert calls[-1] == ({1}, {JUNE, AUGUST})


def test_archiving_joins_and_writes_lines_once(session, tmp_path, written):
    data_dir = write_two_item_histories(tmp_path / "data", {})
    root = str(tmp_path / "ledger")
    tiers_df = JOBS["archive_spent_layers"](
        session, data_dir, cutoff=AUGUST, warehouse=root
    )
    assert tiers_df.filter("tier = 'archive'").count() == 6
    (lines_df,) = written
    lines_df.collect()
    assert "ReusedExchange" in lines_df._jdf.queryExecution().executedPlan().toString()
    assert Warehouse(session, root).unused_folders() == []

    restored_df = JOBS["restore_archived_layers"](
        session, data_dir, cutoff=JUNE, warehouse=root
    )
    assert restored_df.columns == PURCHASE_LINE.columns
    assert sorted(collect_rows(restored_df.select("item_id", "cost"))) == [
        (1, 5),
        (2, 5),
    ]
    assert not any(
        STRING_LINE_ID_COLUMN in schema for schema in get_shuffle_schemas(written[1])
    )
    (superseded_dir,) = Warehouse(session, root).unused_folders()
    assert superseded_dir.endswith("/tier=archive")


def test_supports_archive_without_unit_and_date_columns(spark, tmp_path):
    data_dir = write_two_item_histories(tmp_path / "data", {})
    root = str(tmp_path / "ledger")
    JOBS["archive_spent_layers"](spark, data_dir, cutoff=FEBRUARY, warehouse=root)
    warehouse = Warehouse(spark, root)
    narrow_archive_df = warehouse.read(LINE_ARCHIVE).select(*PURCHASE_LINE.columns)
    assert narrow_archive_df.isEmpty()
    warehouse.commit({LINE_ARCHIVE.name: Replace(narrow_archive_df)})
    JOBS["archive_spent_layers"](spark, data_dir, cutoff=AUGUST, warehouse=root)
    assert (
        JOBS["restore_archived_layers"](
            spark, data_dir, cutoff=APRIL, warehouse=root
        ).count()
        == 4
    )


def test_recount_valuation_prunes_old_counts(session, tmp_path, monkeypatch):
    calls = spy_on_valuations(monkeypatch, refresh)
    recount = (1, 1, received_at(1), 1, str(JUNE), 1, "20", "0")
    data_dir = write_two_item_histories(tmp_path, {COUNT_FEED: [recount] * 2})
    changes_df = refresh_ledger(session, data_dir, recounts=True)
    assert collect_rows(changes_df.filter("run = 1")) == [(1, 1, JUNE, 1, 20, 4)]
    assert calls[-1] == ({1}, {APRIL, JUNE, AUGUST})


def test_large_feed_deduplication_drops_only_exact_duplicates(session):
    first, second = LATE_LINES
    extra_rows = [
        (1, *second[1:]),
        (None, *first[1:]),
        (None, *first[1:]),
        (None, *second[1:]),
    ]
    raw_df = frame(session, LINE_FEED, [first, first, second, *extra_rows])
    actual_df, expected_df = (
        conform_fn(raw_df, LINE_FEED).drop("raw_row")
        for conform_fn in (conform_stored, conform)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_stream_sorts_old_layers_only_when_count_may_need_them(session, tmp_path):
    builder = LedgerBuilder()
    november = date(2023, 11, 1)
    covered = 1
    with_shortfall = 2
    with_return = 3
    only_old = 4
    for item_id, quantity in {
        covered: 10,
        with_shortfall: 15,
        with_return: 10,
        only_old: 0,
    }.items():
        builder.buy(item_id, FEBRUARY, 10, 2)
        builder.count(item_id, STOCKTAKE_DATE, quantity)
    for item_id in (covered, with_shortfall, with_return):
        builder.buy(item_id, november, 10, 5)
    builder.buy(with_return, APRIL, -1, 2)
    ledger = builder.ledger(session)
    counts_df = get_counts_as_of(ledger.inventory, STOCKTAKE_DATE)
    layers_df, _ = prune_old_purchases(ledger.purchases, counts_df, STOCKTAKE_DATE)
    items_with_old_layers = {
        row.item_id for row in layers_df.collect() if row.business_date < november
    }
    assert items_with_old_layers == {with_shortfall, with_return, only_old}

    data_dir = write_tables(tmp_path, builder.tables)
    job = "stream_fifo_revaluation"
    assert_matches_reference(JOBS[job](session, data_dir), job, data_dir)


def test_restatement_revalues_only_counts_after_new_line(
    session, tmp_path, monkeypatch
):
    calls = spy_on_valuations(monkeypatch, closing)
    data_dir = write_two_item_histories(tmp_path, {LINE_FEED: LATE_LINES})
    assert collect_rows(JOBS["backdated_restatement"](session, data_dir)) == [
        (1, AUGUST, 1, 7, 8)
    ]
    assert calls[-1] == ({1}, {JUNE, AUGUST})


def test_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockval.operators.ordered.ROWS_PER_TASK", 4)
    for num_partitions in (
        spark.sparkContext.defaultParallelism + extra for extra in (8, 16)
    ):
        builder = LedgerBuilder()
        for item_id in range(2 * num_partitions):
            builder.buy(item_id, FEBRUARY, 10, 2)
            builder.buy(item_id, FEBRUARY, 10, 3)
            builder.count(item_id, APRIL, 15)
        data_dir = write_tables(tmp_path / str(num_partitions), builder.tables)
        ties_df = JOBS["tie_sensitive_costs"](spark, data_dir)
        plan = ties_df._jdf.queryExecution().executedPlan().toString()
        assert f", {num_partitions}), REPARTITION_BY_NUM" in plan
        assert (
            assert_matches_reference(ties_df, "tie_sensitive_costs", data_dir)
            == 2 * num_partitions
        )


def test_store_purchases_shuffles_ids_as_binary(session, tmp_path, written):
    assert (
        JOBS["store_purchases"](session, write_two_item_histories(tmp_path, {})).count()
        == 10
    )
    shuffled_columns = {
        column
        for df in written
        for schema in get_shuffle_schemas(df)
        for column in schema
    }
    assert {
        dtype for name, dtype in shuffled_columns if name.startswith("purchase_")
    } == {"binary"}


def force_short_ids(monkeypatch):
    monkeypatch.setattr("stockval.ledger.MIN_BYTES_FOR_SHORT_IDS", 0)


@pytest.mark.parametrize("slice_rows", [3, 100_000])
@pytest.mark.parametrize("job", ["count_valuation", "fifo_method_comparison"])
def test_costs_with_short_ids_match_reference(
    spark, awkward_dir, monkeypatch, job, slice_rows
):
    slicing_session = spark.newSession()
    slicing_session.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    force_short_ids(monkeypatch)
    assert assert_matches_reference(
        JOBS[job](slicing_session, awkward_dir), job, awkward_dir
    )


def test_short_ids_preserve_sort_order_with_null_duplicate_and_malformed_ids(
    session, tmp_path, monkeypatch
):
    builder, rng = LedgerBuilder(), Random(0)
    # Synthetic malformed ids for this test.
    header_ids = [guid(2), guid(1), guid(1), guid(1).upper(), "z", "é", "", None]
    item_ids = [None, 0, 1, 63, 64, -1, -64, 2**62]
    builder.tables[PURCHASE_HEADER] = [
        (header_id, 1, FEBRUARY) for header_id in header_ids
    ]
    builder.tables[PURCHASE_HEADER] += [
        ("z", 1, None),
        ("é", 1, None),
        ("z", None, FEBRUARY),
    ]
    for cost in range(1, 120):
        builder.line(
            rng.choice(header_ids), rng.choice(item_ids), rng.choice([1, 2, -1]), cost
        )
    builder.tables[PURCHASE_LINE] += builder.tables[PURCHASE_LINE][:10]
    rng.shuffle(builder.tables[PURCHASE_LINE])
    for item_id in item_ids:
        for quantity in range(20):
            builder.count(item_id, date(2023, 3, 1 + quantity), quantity)
        builder.count(item_id, APRIL, 1, unit=None)
    ledger = open_ledger(session, write_tables(tmp_path, builder.tables))
    expected = collect_rows(value_counts(ledger))
    force_short_ids(monkeypatch)
    assert_same_rows(collect_rows(value_counts(ledger)), expected)
