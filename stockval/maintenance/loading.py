"""Load feeds, worklists and generated data into a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.maintenance.purchases import PurchaseStore
from stockval.operators.admission import (
    BATCH_KEY,
    summarize_batches,
    filter_to_batches,
    validate_batches,
)
from stockval.operators.feeds import (
    conform,
    conform_stored,
    get_malformed_rows,
    to_quarantine_rows,
)
from stockval.operators.generate import (
    SeedSpec,
    generate_ledger,
    generate_worklist,
    randomize_order,
)
from stockval.operators.quality import count_constraint_violations
from stockval.operators.rows import (
    prepare_skewed_lookup,
    semi_join,
    prefilter_for_join,
    union_all,
)
from stockval.schema import (
    COST_WORKLIST,
    INVENTORY,
    LINE_ARCHIVE,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    Feed,
    Table,
)
from stockval.session import run_concurrently
from stockval.sources.deliveries import Delivery
from stockval.sources.layout import Layout
from stockval.sources.scratch import materialize, materialize_all, temporary_stages
from stockval.sources.warehouse import Append, Change, Replace, Warehouse

QUARANTINE = "quarantine"
BATCH_LOG = "batch_log"
LOADED_FEED_ROWS = "loaded_feed_row"

_FEED_ROW_KEY = ["feed", "feed_id"]
_BATCH_LAYOUT = Layout(("batch_id",))


def create_missing_tables(
    warehouse: Warehouse,
    tables: Iterable[Table],
    initial_rows: Callable[[Table], DataFrame],
    layouts: Mapping[Table, Layout] | None = None,
) -> None:
    """Create and populate any ``tables`` that do not exist, leaving existing tables unchanged."""
    if missing := [table for table in tables if table.name not in warehouse]:
        layouts = layouts or {}
        warehouse.commit(
            {t.name: Replace(initial_rows(t), layouts.get(t)) for t in missing}
        )


def build_append_changes(
    warehouse: Warehouse, new_rows: Mapping[Table, DataFrame]
) -> dict[str, Change]:
    """Build changes that append validated rows to their tables and any up-to-date purchase store."""
    changes: dict[str, Change] = {
        table.name: Append(df) for table, df in new_rows.items()
    }
    store = PurchaseStore(warehouse)
    source_tables = (PURCHASE_HEADER, PURCHASE_LINE)
    if store.is_current and new_rows.keys() & source_tables:
        source_dfs = (
            new_rows[t] if t in new_rows else warehouse.read(t).limit(0)
            for t in source_tables
        )
        changes |= store.additions(*source_dfs)
    return changes


def build_quarantine_changes(warehouse: Warehouse, df: DataFrame) -> dict[str, Change]:
    """Build the change that appends ``df`` to the quarantine, skipping rows already there."""
    if QUARANTINE in warehouse:
        quarantined = semi_join(warehouse.read(QUARANTINE, near=df), df, ["batch_id"])
        df = df.join(quarantined, _FEED_ROW_KEY, "left_anti")
    return {QUARANTINE: Append(df, _BATCH_LAYOUT)}


def stage_feeds(warehouse: Warehouse, raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Write each feed's well-formed rows to ``staged_<table>`` and quarantine malformed rows.

    Returns all conformed rows.
    """
    conformed = union_all(conform(raw_df, feed) for feed, raw_df in raw_feeds.items())
    conformed = materialize(
        conformed.withColumn("raw_row", F.expr("IF(well_formed, NULL, raw_row)"))
    )
    staging_changes = {
        f"staged_{feed.target.name}": Replace(
            conformed.filter(f"well_formed AND feed = '{feed.name}'").select(
                *feed.columns
            )
        )
        for feed in raw_feeds
    }
    warehouse.commit(
        {
            **staging_changes,
            **build_quarantine_changes(warehouse, get_malformed_rows(conformed)),
        }
    )
    return conformed


def load_batches(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append batches that satisfy all constraints, and quarantine the rows of rejected batches."""
    if delivery.is_new:
        with temporary_stages():
            warehouse.commit(batch_changes(warehouse, delivery))


def batch_changes(warehouse: Warehouse, delivery: Delivery) -> dict[str, Change]:
    """Build the changes that ``load_batches`` commits. Reloading the same rows is idempotent.

    ``loaded_feed_row`` tracks the rows accepted so far, and ``batch_log`` records each validation
    result with a fingerprint of the validated rows. Late-arriving rows of an accepted batch are
    validated as a separate batch. If any is invalid, all are rejected, and previously stored rows
    are kept. Rejection is permanent: it also applies to any rows of that batch that arrive later.
    """
    conformed = materialize_all(
        {feed: conform_stored(raw_df, feed) for feed, raw_df in delivery.rows.items()}
    )
    previous_results = _read_previous_batch_results(warehouse, conformed)
    if previous_results is not None:
        conformed = _filter_unprocessed_rows(warehouse, conformed, previous_results)

    existing_rows = {
        feed.target: _find_key_conflict_candidates(warehouse, feed.target, df)
        for feed, df in conformed.items()
    }
    batch_results = materialize(
        validate_batches(conformed, existing_rows, previous_results)
    )
    accepted = filter_to_batches(
        conformed, batch_results.filter("verdict = 'accepted'")
    )
    rejected = union_all(
        to_quarantine_rows(df, F.col("verdict"))
        for df in filter_to_batches(
            conformed, batch_results.filter("verdict != 'accepted'")
        ).values()
    )
    new_rows = {
        feed.target: df.select(*feed.target.columns) for feed, df in accepted.items()
    }
    loaded_keys = union_all(
        df.select(*_FEED_ROW_KEY, "batch_id") for df in accepted.values()
    )
    return {
        **build_append_changes(warehouse, new_rows),
        LOADED_FEED_ROWS: Append(loaded_keys, _BATCH_LAYOUT),
        BATCH_LOG: Append(batch_results, _BATCH_LAYOUT),
        **build_quarantine_changes(warehouse, rejected),
        **delivery.receipt,
    }


def _find_key_conflict_candidates(
    warehouse: Warehouse, table: Table, new_rows: DataFrame
) -> DataFrame:
    """Return a superset of stored rows sharing a key with ``new_rows``, including archived lines."""
    existing_rows = warehouse.read(table, near=new_rows)
    if table == PURCHASE_LINE and LINE_ARCHIVE.name in warehouse:
        archived_lines = warehouse.read(LINE_ARCHIVE, near=new_rows)
        existing_rows = existing_rows.unionByName(archived_lines.select(*table.columns))
    return prefilter_for_join(existing_rows, new_rows, table.key)


def _read_previous_batch_results(
    warehouse: Warehouse, conformed: Mapping[Feed, DataFrame]
) -> DataFrame | None:
    """Return earlier validation results for the incoming batches, or ``None`` if there are none."""
    if BATCH_LOG not in warehouse:
        return None
    incoming_batches = summarize_batches(conformed)
    previous_results = materialize(
        semi_join(
            warehouse.read(BATCH_LOG, near=incoming_batches),
            incoming_batches,
            BATCH_KEY,
        )
    )
    return None if previous_results.isEmpty() else previous_results


def _filter_unprocessed_rows(
    warehouse: Warehouse,
    conformed: Mapping[Feed, DataFrame],
    previous_results: DataFrame,
) -> dict[Feed, DataFrame]:
    """Drop rows already loaded and batches already rejected with the same fingerprint."""
    loaded_keys = semi_join(
        warehouse.read(LOADED_FEED_ROWS, near=previous_results),
        previous_results,
        ["batch_id"],
    )
    pending_rows = materialize_all(
        {
            feed: df.join(loaded_keys, _FEED_ROW_KEY, "left_anti")
            for feed, df in conformed.items()
        }
    )
    new_batches = summarize_batches(pending_rows).join(
        previous_results, [*BATCH_KEY, "fingerprint"], "left_anti"
    )
    return materialize_all(
        filter_to_batches(pending_rows, materialize(new_batches.select(*BATCH_KEY)))
    )


def _filter_new_worklist_items(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    items = items.select("item_id")
    if COST_WORKLIST.name not in warehouse:
        return items
    return items.join(
        prepare_skewed_lookup(warehouse.read(COST_WORKLIST).distinct()),
        "item_id",
        "left_anti",
    )


def merge_worklist(
    warehouse: Warehouse, items: DataFrame, progress: Mapping[str, int] | None = None
) -> None:
    """Append every row of ``items`` whose item is not already in the worklist.

    As with SQL MERGE, all duplicates of a new item are inserted, as are all nulls.
    """
    warehouse.commit(
        {COST_WORKLIST.name: Append(_filter_new_worklist_items(warehouse, items))},
        progress,
    )


def merge_worklist_once(warehouse: Warehouse, items: DataFrame) -> None:
    """Merge ``items`` unless they match the last merged input, so reruns do not reinsert nulls."""
    fingerprint_expr = (
        "xxhash64(count(*), sum(CAST(xxhash64(item_id) AS decimal(20,0))))"
    )
    fingerprint = items.selectExpr(fingerprint_expr).first()[0]
    if warehouse.progress(COST_WORKLIST.name) != fingerprint:
        merge_worklist(warehouse, items, progress={COST_WORKLIST.name: fingerprint})


def insert_rows(warehouse: Warehouse, new_rows: Mapping[Table, DataFrame]) -> DataFrame:
    """Atomically insert typed rows into their tables, and return the inserted count per table.

    A null in a ledger table, or a duplicate or existing key, raises ``ValueError`` and nothing is
    inserted. The input is materialized once, so the rows written are exactly those validated.
    """

    def validate_new_rows(table: Table) -> DataFrame:
        df = rows_to_check = materialize(new_rows[table].to(table.schema))
        if not table.key:
            return df
        if table.name in warehouse:
            rows_to_check = df.unionByName(
                semi_join(
                    _find_key_conflict_candidates(warehouse, table, df), df, table.key
                )
            )
        violations = count_constraint_violations(rows_to_check, table).first()
        if violations.incomplete_rows or violations.surplus_rows:
            raise ValueError(
                f"{table.name} has {violations.incomplete_rows} rows with a null"
                f" and {violations.surplus_rows} that repeat a key"
            )
        return df

    validated_rows = run_concurrently(warehouse.spark, validate_new_rows, new_rows)
    warehouse.commit(build_append_changes(warehouse, validated_rows))
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in validated_rows.items()
    )


@temporary_stages()
def seed(warehouse: Warehouse, units: DataFrame, spec: SeedSpec) -> None:
    """Append a generated ledger for the distinct ``units``, and merge its items into the worklist.

    The units must be new to the warehouse, so generated keys cannot collide with existing ones.
    """
    for name in (PURCHASE_HEADER.name, INVENTORY.name):
        if (
            name in warehouse
            and not semi_join(units, warehouse.read(name), ["unit_id"]).isEmpty()
        ):
            raise ValueError(
                f"{name} already holds rows of a unit that is to be seeded"
            )
    items = _filter_new_worklist_items(
        warehouse, generate_worklist(warehouse.spark, spec)
    )
    generated = {
        **generate_ledger(units, spec).tables,
        COST_WORKLIST: randomize_order(items, spec.seed),
    }
    warehouse.commit(build_append_changes(warehouse, generated))
