"""Incremental ledger jobs that process one delivery or one unit instead of the whole ledger."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.maintenance import loading, refresh
from stockval.maintenance.purchases import UNIT_PURCHASES, PurchaseStore
from stockval.operators.admission import assign_delivery_numbers, filter_to_batches
from stockval.operators.rows import union_all
from stockval.plans.inputs import (
    DEFAULT_UNIT,
    STOCKTAKE_DATE,
    open_delivery,
    open_feeds,
    open_tables,
    open_warehouse,
)
from stockval.plans.valuation import fifo_cost
from stockval.schema import (
    COST_WORKLIST,
    FEEDS,
    HEADER_FEED,
    LEDGER_TABLES,
    LINE_FEED,
    Feed,
)
from stockval.session import run_concurrently
from stockval.sources.folder import Folder
from stockval.sources.parquet import write_folder
from stockval.sources.scratch import materialize, temporary_folder, temporary_stages
from stockval.sources.warehouse import Warehouse


def _init_ledger_warehouse(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Open the warehouse at ``root`` and copy in missing ledger tables, optimised for lookups."""
    store = open_warehouse(spark, root)
    read = open_tables(spark, data_dir)
    loading.create_missing_tables(store, LEDGER_TABLES, read, refresh.LEDGER_LAYOUTS)
    return store


def store_purchases(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the ledger's purchase store, organised by unit and date, and return its rows.

    Subsequent loads add to the store, and ``fifo_cost`` on this warehouse reads only one unit.
    """
    store = _init_ledger_warehouse(spark, data_dir, warehouse)
    PurchaseStore(store).build()
    return store.read(UNIT_PURCHASES)


def unit_purchase_store(
    spark: SparkSession,
    data_dir: str,
    *,
    units: tuple[int, ...] = (DEFAULT_UNIT, 5),
    count_date: date = STOCKTAKE_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Build the purchase store, load the purchase feeds, and value each of ``units`` separately.

    Returns a ``purchase`` record per stored purchase and a ``value`` record per unit and worklist
    row.
    """
    store = _init_ledger_warehouse(spark, data_dir, warehouse)
    PurchaseStore(store).build()
    loading.load_batches(store, open_delivery(store, data_dir, HEADER_FEED, LINE_FEED))

    worklist = open_tables(spark, data_dir)(COST_WORKLIST)
    value_unit = partial(
        fifo_cost, spark, store.root, count_date=count_date, worklist=worklist
    )
    labels = {"record_type": F.lit("value"), "business_date": F.lit(count_date)}
    valuation_dfs = (
        value_unit(unit_id=unit).withColumns({**labels, "unit_id": F.lit(unit)})
        for unit in units
    )
    purchases = store.read(UNIT_PURCHASES).withColumn("record_type", F.lit("purchase"))
    return union_all([purchases, *valuation_dfs]).select(
        "record_type",
        "unit_id",
        "business_date",
        "item_id",
        "purchase_header_id",
        "purchase_line_id",
        "quantity",
        "cost",
        "fifo",
    )


def refresh_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: str | None = None,
    recounts: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Load new feed files and revalue the affected counts.

    ``feeds`` is the directory containing the three feeds and defaults to ``data_dir``. If
    ``recounts`` is set, a resubmitted count replaces the stored one; otherwise its count sheet is
    rejected. The first call also copies the ledger from ``data_dir`` and values it as run 0.
    Returns the counts inserted or updated by this call, each with its ``run``. Safe to rerun after
    an interruption.
    """
    store = _init_ledger_warehouse(spark, data_dir, warehouse)
    delivery = open_delivery(store, feeds or data_dir, *FEEDS)
    return refresh.refresh(store, delivery, recounts=recounts)


def incremental_ledger_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 1, 1),
    months: int = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the feeds month by month and return the counts restated by each run.

    A batch is assigned to the month (UTC) of its last row; batches outside the range go to the
    first or last month. Each month is passed to ``refresh_ledger`` as files, followed by a final
    call that finds no new data. An interrupted backfill resumes at the first month without a run.
    """
    store = open_warehouse(spark, warehouse)
    return _refresh_by_month(store, data_dir, first_month, months, recounts=False)


def refresh_with_recounts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 1, 1),
    months: int = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the feeds month by month, upserting recounts and corrections into stored counts.

    Otherwise behaves like ``incremental_ledger_refresh``. Returns, per ``run``, the counts that
    were inserted or whose quantity or FIFO cost changed. A recount also restates the count that
    uses it as a top-up.
    """
    store = open_warehouse(spark, warehouse)
    return _refresh_by_month(store, data_dir, first_month, months, recounts=True)


def _refresh_by_month(
    store: Warehouse, data_dir: str, first_month: date, months: int, *, recounts: bool
) -> DataFrame:
    spark = store.spark
    backlog = open_feeds(spark, data_dir, *FEEDS)
    month_starts = [first_month.replace(day=1)]
    while len(month_starts) < months:
        month_starts.append((month_starts[-1] + timedelta(days=31)).replace(day=1))

    def write_monthly_feed(month: int, feed: Feed) -> None:
        month_df = filter_to_batches(
            backlog, batches.filter(F.col("delivery") == month)
        )[feed]
        write_folder(
            month_df.select(*feed.columns),
            f"{landing_dir}/{feed.name}.parquet/month-{month}",
        )

    def run_refresh() -> None:
        refresh_ledger(
            spark, data_dir, feeds=landing_dir, recounts=recounts, warehouse=store.root
        )

    with temporary_folder(spark, "inbox") as landing_dir, temporary_stages():
        batches = materialize(assign_delivery_numbers(backlog, month_starts[1:]))
        for feed in FEEDS:
            Folder(spark, f"{landing_dir}/{feed.name}.parquet").create()
        run_refresh()
        for month in range(max(refresh.get_last_run(store), 0) + 1, months + 1):
            run_concurrently(spark, partial(write_monthly_feed, month), FEEDS)
            run_refresh()
        run_refresh()
    return Warehouse(spark, store.root).read(refresh.VALUATION_CHANGES)
