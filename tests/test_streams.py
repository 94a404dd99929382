"""Tests that streaming jobs produce the expected results regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from stockval import Warehouse
from stockval.cli import JOBS
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger
from stockval.schema import (
    COUNT_FEED,
    HEADER_FEED,
    LINE_FEED,
    PURCHASE_LINE,
    VALUATION_REQUEST,
)
from stockval.sources.layout import BUCKETS_SETTING
from stockval.streaming import valuation
from tests.compare import (
    get_scanned_partitions,
    collect_rows,
)
from tests.tables import (
    LedgerBuilder,
    append_file,
    frame,
    guid,
    received_at,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

STREAMED_TABLES = {
    "stream_purchase_ingest": (HEADER_FEED, LINE_FEED),
    "stream_unmatched_lines": (HEADER_FEED, LINE_FEED),
    "stream_feed_health": (LINE_FEED,),
    "stream_count_valuation": (COUNT_FEED,),
    "stream_valuation_requests": (VALUATION_REQUEST,),
    "stream_last_purchase_cost": (PURCHASE_LINE,),
    "stream_fifo_revaluation": (PURCHASE_LINE,),
}
STREAMS_WITH_QUARANTINE = ("stream_purchase_ingest", "stream_count_valuation")


def test_purchase_is_retracted_when_earlier_record_arrives_out_of_order(
    spark, tmp_path
):
    header = (1, 1, received_at(5), guid(1), 1, "2024-01-01")
    line = (1, 1, received_at(5), guid(11), guid(1), 5, "1", "2")
    data_dir = write_tables(
        tmp_path / "data", {HEADER_FEED: [header], LINE_FEED: [line]}
    )
    run = partial(
        JOBS["stream_purchase_ingest"],
        spark,
        data_dir,
        warehouse=str(tmp_path / "root"),
    )
    assert run().count() == 1

    append_file(
        data_dir, LINE_FEED, [(2, 2, received_at(4), guid(11), guid(404), 5, "1", "2")]
    )
    assert run().count() == 0


@pytest.fixture(scope="module")
def bucketing_spark(spark):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "16")
    return session


def build_forty_histories():
    builder = LedgerBuilder()
    for item in range(40):
        builder.buy(item, date(2023, 1, 1), 10, item)
        builder.count(item, STOCKTAKE_DATE, 5)
    return builder


def test_single_request_scans_one_partition(bucketing_spark, tmp_path):
    ledger = open_ledger(
        bucketing_spark, write_tables(tmp_path, build_forty_histories().tables)
    )
    request_df = frame(bucketing_spark, VALUATION_REQUEST, [(1, STOCKTAKE_DATE, 7)])
    job = valuation.build_request_valuation_job(
        Warehouse(bucketing_spark, str(tmp_path)), ledger, request_df
    )
    first_df, second_df = (
        job.changes(request_df)[valuation.ANSWERED_REQUESTS].rows for _ in range(2)
    )
    assert (
        collect_rows(first_df) == collect_rows(second_df) == [(1, STOCKTAKE_DATE, 7, 7)]
    )
    (partition,) = get_scanned_partitions(second_df)
    assert partition.startswith("bucket=")


def test_single_line_scans_one_partition_each_of_headers_and_state(
    bucketing_spark, tmp_path
):
    builder = build_forty_histories()
    warehouse = Warehouse(bucketing_spark, str(tmp_path))
    ledger = open_ledger(bucketing_spark, write_tables(tmp_path, builder.tables))
    job = valuation.last_prices(warehouse, ledger.headers, ledger.lines)
    warehouse.commit(job.changes(ledger.lines))
    builder.line(guid(7), 7, 1, 99)
    line_df = frame(bucketing_spark, PURCHASE_LINE, builder.tables[PURCHASE_LINE][-1:])
    prices_df = job.changes(line_df)[valuation.LAST_PRICES].rows
    assert collect_rows(prices_df.select("item_id", "cost", "line_count")) == [
        (7, 99, 2)
    ]
    partitions = get_scanned_partitions(prices_df)
    assert len(partitions) <= 2 and all(
        name.startswith("bucket=") for name in partitions
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "line_feed.parquet").mkdir()
    run = partial(
        JOBS["stream_feed_health"], spark, str(tmp_path), warehouse=f"{tmp_path}/root"
    )
    assert run().isEmpty()

    append_file(
        tmp_path,
        LINE_FEED,
        [(1, 1, received_at(23.9), guid(11), guid(1), 5, "3", "2")] * 2,
    )
    assert collect_rows(run()) == [(received_at(0).date(), 2, 1, 0, 6)]
