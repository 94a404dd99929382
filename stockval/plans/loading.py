"""Jobs that load data into a warehouse or update its ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.ledger import Ledger
from stockval.maintenance import archive, closing, loading, recounts
from stockval.operators.rows import upsert_rows, split_by_bloom_filter, union_all
from stockval.operators.valuation import value_listed_counts
from stockval.plans.inputs import (
    STOCKTAKE_DATE,
    open_delivery,
    open_feeds,
    open_ledger,
    open_tables,
    open_warehouse,
    publish,
    open_working_copy,
)
from stockval.schema import (
    COST_WORKLIST,
    COUNT_FEED,
    COUNT_KEY,
    FEEDS,
    HEADER_FEED,
    INVENTORY,
    LEDGER_TABLES,
    LEDGER_TYPES,
    LINE_ARCHIVE,
    LINE_FEED,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    STORED_TABLES,
    WORKLIST_FEED,
)
from stockval.sources.warehouse import Warehouse


def conform_feeds(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Cast the raw feeds, stage well-formed rows and quarantine the rest. Returns all rows."""
    store = open_warehouse(spark, warehouse)
    conformed_df = loading.stage_feeds(store, open_feeds(spark, data_dir, *FEEDS))
    return conformed_df.select("feed", "feed_id", *LEDGER_TYPES, "well_formed")


def append_purchases(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append incoming purchase documents, rejecting any batch that violates a constraint.

    Skips feed files that an earlier load fully processed. Returns the stored lines, left-joined to
    their headers for the unit and date.
    """
    store = open_working_copy(
        spark, data_dir, warehouse, PURCHASE_HEADER, PURCHASE_LINE
    )
    loading.load_batches(store, open_delivery(store, data_dir, HEADER_FEED, LINE_FEED))
    lines = store.read(PURCHASE_LINE)
    headers = store.read(PURCHASE_HEADER)
    return lines.join(headers, "purchase_header_id", "left").select(*LEDGER_TYPES)


def append_counts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append incoming count sheets, rejecting any that violate a constraint. Returns all counts."""
    store = open_working_copy(spark, data_dir, warehouse, INVENTORY)
    loading.load_batches(store, open_delivery(store, data_dir, COUNT_FEED))
    return store.read(INVENTORY)


def upsert_recounts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert recounts and corrections, and return every stored count with its merge ``action``."""
    store = open_working_copy(spark, data_dir, warehouse, INVENTORY)
    changes = recounts.upsert_counts(store, open_tables(spark, data_dir)(COUNT_FEED))
    return (
        store.read(INVENTORY)
        .join(changes.select(*INVENTORY.key, "action"), list(INVENTORY.key), "left")
        .fillna({"action": "unchanged"})
    )


def merge_worklist(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Insert new feed items into the worklist and return it. Existing rows are not updated."""
    store = open_working_copy(spark, data_dir, warehouse, COST_WORKLIST)
    loading.merge_worklist(store, open_tables(spark, data_dir)(WORKLIST_FEED))
    return store.read(COST_WORKLIST)


def load_and_value(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Run end to end: create the tables, load all feeds, merge the worklist and value its counts.

    Overwrites ``worklist_valuation``. Safe to rerun on the same warehouse after an interruption:
    every step detects what it has already committed.
    """
    store = open_working_copy(spark, data_dir, warehouse, *STORED_TABLES)
    loading.load_batches(store, open_delivery(store, data_dir, *FEEDS))
    loading.merge_worklist_once(store, open_tables(spark, data_dir)(WORKLIST_FEED))
    ledger = archive.with_archive(store, Ledger.from_reader(store.read))
    valued_counts = value_listed_counts(ledger, store.read(COST_WORKLIST))
    return publish(
        store,
        "worklist_valuation",
        valued_counts.select(*COUNT_KEY, "quantity", "fifo"),
    )


def backdated_restatement(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load late-arriving and backdated purchases, and restate the counts whose FIFO cost changes.

    ``count_cost`` holds the cost of every count, both before and after the load. It is refreshed
    first if another job has modified the ledger. Returns the counts restated by this load.
    """
    store = open_working_copy(spark, data_dir, warehouse, *LEDGER_TABLES)
    return closing.load_and_restate(
        store, open_delivery(store, data_dir, HEADER_FEED, LINE_FEED)
    )


def count_cost_writeback(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the FIFO cost back to counts that were entered with a placeholder cost of 0.

    Returns all stored counts. Idempotent: a rerun on an unchanged ledger stores and returns the
    same rows.
    """
    store = open_working_copy(spark, data_dir, warehouse, INVENTORY)
    updated_counts = closing.book_costs(store, open_ledger(spark, data_dir, store))
    return (
        store.read(INVENTORY)
        .join(
            updated_counts.selectExpr(*INVENTORY.key, "true AS updated"),
            list(INVENTORY.key),
            "left",
        )
        .fillna({"updated": False})
    )


def opening_counts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Add an opening count, derived from the first purchase, to each history that lacks one."""
    store = open_working_copy(spark, data_dir, warehouse, INVENTORY)
    return closing.add_opening_counts(store, open_ledger(spark, data_dir, store))


def archive_spent_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = STOCKTAKE_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Archive lines that no valuation on or after ``cutoff`` needs. Returns each line's tier."""
    store = open_warehouse(spark, warehouse)
    archive.archive_lines(store, open_ledger(spark, data_dir, store), cutoff)
    return _read_line_tiers(store)


def restore_archived_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = STOCKTAKE_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Restore and return the archived lines needed by valuations on or after ``cutoff``.

    Run after late-arriving returns or recounts, or with an earlier ``cutoff`` to reopen a period.
    ``warehouse`` holds the archive and defaults to ``data_dir``.
    """
    store = open_warehouse(spark, warehouse or data_dir)
    return archive.restore_lines(store, open_ledger(spark, data_dir, store), cutoff)


def archive_load_and_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = STOCKTAKE_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Create the archive if missing, load all feeds, and restore any lines that are needed again.

    A batch that reuses an archived line's id is rejected like any other duplicate key. Returns each
    line's ``tier``: ``live``, ``archive``, or ``restored`` if this call restored it. Afterwards,
    valuations on or after ``cutoff`` get the same cost from the live lines as from the full ledger.
    """
    store = open_working_copy(spark, data_dir, warehouse, PURCHASE_HEADER, INVENTORY)
    if LINE_ARCHIVE.name not in store:
        archive.archive_lines(store, open_ledger(spark, data_dir, store), cutoff)
    loading.load_batches(store, open_delivery(store, data_dir, *FEEDS))
    restored_lines = archive.restore_lines(
        store, Ledger.from_reader(store.read), cutoff
    )
    restored_tiers = restored_lines.selectExpr("purchase_line_id", "'restored' AS tier")
    candidate_df, unmatched_df = split_by_bloom_filter(
        _read_line_tiers(store), restored_tiers, PURCHASE_LINE.key
    )
    return upsert_rows(candidate_df, restored_tiers, PURCHASE_LINE.key).unionByName(
        unmatched_df
    )


def _read_line_tiers(store: Warehouse) -> DataFrame:
    return union_all(
        store.read(table).selectExpr("purchase_line_id", f"'{tier}' AS tier")
        for tier, table in {"live": PURCHASE_LINE, "archive": LINE_ARCHIVE}.items()
    )
