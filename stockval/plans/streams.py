"""Streaming jobs. Each processes the available files in ``data_dir`` and returns its output table.

Rerunning a job on the same ``warehouse`` resumes where it stopped. ``files_per_batch`` limits the
size of a micro-batch. To run a stream continuously, start its ``StreamJob`` with an interval.

``ledger`` is the stored ledger that a stream belongs to and uses for lookups, and defaults to
``data_dir``. If it is a warehouse and ``warehouse`` is not set, the stream writes its tables there
under the job's name (``StreamTables``). Resetting a warehouse restarts every stream stored in it.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockval.maintenance import loading, recounts
from stockval.operators.rows import union_all
from stockval.plans.inputs import (
    STOCKTAKE_DATE,
    open_for_valuation,
    open_stream_tables,
    open_tables,
    open_warehouse,
)
from stockval.plans.storage import reset_ledger
from stockval.schema import (
    COUNT_FEED,
    COUNT_KEY,
    HEADER_FEED,
    INVENTORY,
    LEDGER_TABLES,
    LINE_FEED,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    VALUATION_REQUEST,
)
from stockval.sources.parquet import stream_table
from stockval.streaming import feeds, valuation


def stream_purchase_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the header and line feeds into clean purchases, regardless of arrival order."""
    store = open_stream_tables(
        spark, "stream_purchase_ingest", ledger or data_dir, warehouse
    )
    headers = stream_table(spark, data_dir, HEADER_FEED, files_per_batch)
    lines = stream_table(spark, data_dir, LINE_FEED, files_per_batch)
    feeds.purchase_ingest(store, headers, lines).catch_up()
    return feeds.read_ingested_purchases(store)


def stream_unmatched_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_hours: int = 24,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on lines with no header within ``tolerance_hours``, since valuations exclude them."""
    store = open_stream_tables(
        spark, "stream_unmatched_lines", ledger or data_dir, warehouse
    )
    headers = stream_table(spark, data_dir, HEADER_FEED, files_per_batch)
    lines = stream_table(spark, data_dir, LINE_FEED, files_per_batch)
    feeds.build_unmatched_line_alerts_job(
        store, headers, lines, timedelta(hours=tolerance_hours)
    ).catch_up()
    return feeds.read_open_alerts(store).select(
        "feed_id", "batch_id", "purchase_header_id"
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily line feed metrics: volume, redeliveries, malformed rows and value received."""
    store = open_stream_tables(
        spark, "stream_feed_health", ledger or data_dir, warehouse
    )
    feeds.build_feed_health_job(
        store, stream_table(spark, data_dir, LINE_FEED, files_per_batch)
    ).catch_up()
    return store.read(feeds.FEED_HEALTH)


def stream_count_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Value counts as their sheets arrive, and revalue them when they are corrected."""
    ledger = ledger or data_dir
    store = open_stream_tables(
        spark, "stream_count_valuation", ledger, warehouse, *LEDGER_TABLES
    )
    counts = stream_table(spark, data_dir, COUNT_FEED, files_per_batch)
    valuation.count_valuation(
        store, open_for_valuation(spark, ledger), counts
    ).catch_up()
    return store.read(valuation.VALUED_COUNTS).select(*COUNT_KEY, "quantity", "fifo")


def stream_valuation_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process each valuation request exactly once as it arrives."""
    ledger = ledger or data_dir
    required_tables = LEDGER_TABLES
    store = open_stream_tables(
        spark, "stream_valuation_requests", ledger, warehouse, *required_tables
    )
    requests = stream_table(spark, data_dir, VALUATION_REQUEST, files_per_batch)
    valuation.build_request_valuation_job(
        store, open_for_valuation(spark, ledger), requests
    ).catch_up()
    return store.read(valuation.ANSWERED_REQUESTS)


def stream_last_purchase_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest purchase price per unit and item from a stream of purchase lines."""
    ledger = ledger or data_dir
    required_tables = (PURCHASE_HEADER,)
    store = open_stream_tables(
        spark, "stream_last_purchase_cost", ledger, warehouse, *required_tables
    )
    lines = stream_table(spark, data_dir, PURCHASE_LINE, files_per_batch)
    valuation.last_prices(
        store, open_tables(spark, ledger)(PURCHASE_HEADER), lines
    ).catch_up()
    return store.read(valuation.LAST_PRICES).select(
        "unit_id", "item_id", "purchase_line_id", "business_date", "cost", "line_count"
    )


def stream_fifo_revaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    ledger: str | None = None,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a stocktake's FIFO costs as purchase lines arrive out of date order."""
    ledger = ledger or data_dir
    required_tables = (PURCHASE_HEADER, INVENTORY)
    store = open_stream_tables(
        spark, "stream_fifo_revaluation", ledger, warehouse, *required_tables
    )
    read = open_tables(spark, ledger)
    lines = stream_table(spark, data_dir, PURCHASE_LINE, files_per_batch)
    valuation.build_stocktake_revaluation_job(
        store, read(PURCHASE_HEADER), read(INVENTORY), lines, count_date
    ).catch_up()
    return store.read(valuation.STOCKTAKE_COSTS)


def stream_reset_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Simulate a restart on a copy of the ledger: stream, reset, reload with recounts, and replay.

    Returns the stocktake's stored costs for each ``phase``: ``before`` (before the reset),
    ``reset`` (immediately after it) and ``after`` (after replaying the stream).
    """
    read = open_tables(spark, data_dir)
    root = open_warehouse(spark, None).root
    open_store = partial(open_warehouse, spark, root)
    seed_tables = {table: read(table) for table in (PURCHASE_HEADER, INVENTORY)}
    stream_options = {"count_date": count_date, "files_per_batch": files_per_batch}
    run_stream = partial(
        stream_fifo_revaluation, ledger=root, warehouse=root, **stream_options
    )

    loading.insert_rows(open_store(), seed_tables)
    costs_by_phase = {"before": run_stream(spark, data_dir)}
    reset_ledger(spark, root)
    costs_by_phase["reset"] = open_store().read(valuation.STOCKTAKE_COSTS)
    loading.insert_rows(open_store(), seed_tables)
    recounts.upsert_counts(open_store(), read(COUNT_FEED))
    costs_by_phase["after"] = run_stream(spark, data_dir)
    return union_all(
        df.selectExpr(f"'{phase}' AS phase", "*")
        for phase, df in costs_by_phase.items()
    )
