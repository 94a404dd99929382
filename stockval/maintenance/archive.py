"""Archive consumed purchase lines so current valuations skip them, and restore them when needed.

An archived line is still part of the ledger. Its id stays reserved, and jobs that store costs for
historical counts still read it, so archiving causes no restatement. Valuations on or after the
cutoff read only live lines. A late return or an upward recount can make them depend on older lines;
``restore_lines`` then restores only the missing ones.

An up-to-date purchase store is split the same way in the same commit, so it remains usable.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from stockval.ledger import LedgerSubset, Ledger
from stockval.maintenance.purchases import (
    ARCHIVED_PURCHASES,
    UNIT_DATE_LAYOUT,
    UNIT_PURCHASES,
    PurchaseStore,
)
from stockval.maintenance.refresh import LEDGER_LAYOUTS
from stockval.operators.flows import assign_line_tiers, assign_purchase_tiers
from stockval.operators.rows import prefilter_for_join, split_by_bloom_filter, union_all
from stockval.schema import LINE_ARCHIVE, PURCHASE_LINE
from stockval.sources.layout import Layout
from stockval.sources.scratch import leaves_only_result, materialize, temporary_stages
from stockval.sources.warehouse import Append, Change, Replace, Warehouse

_LINE_KEY = list(PURCHASE_LINE.key)


def with_archive(warehouse: Warehouse, ledger: Ledger) -> Ledger:
    """Return ``ledger`` extended with all lines archived in ``warehouse``."""
    if LINE_ARCHIVE.name not in warehouse:
        return ledger
    archived_lines = warehouse.read(LINE_ARCHIVE).select(*PURCHASE_LINE.columns)
    return replace(ledger, lines=ledger.lines.unionByName(archived_lines))


@temporary_stages()
def archive_lines(warehouse: Warehouse, ledger: Ledger, cutoff: date) -> None:
    """Archive lines not needed by valuations on or after ``cutoff``. Does not scan the archive."""
    lines, layout = assign_line_tiers(
        ledger, cutoff, LINE_ARCHIVE.columns
    ), _line_layout(warehouse)
    archive = (
        warehouse.read(LINE_ARCHIVE) if LINE_ARCHIVE.name in warehouse else LINE_ARCHIVE
    )
    tier_columns = {"live": PURCHASE_LINE.columns, "archive": archive.columns}
    if layout:
        lines = materialize(lines)
        live_lines, consumed_lines = (
            lines.filter(f"tier = '{tier}'").select(*tier_columns[tier])
            for tier in tier_columns
        )
    else:
        live_lines, consumed_lines = warehouse.write_parts(lines, "tier", tier_columns)
    changes = {
        PURCHASE_LINE.name: Replace(live_lines, layout),
        LINE_ARCHIVE.name: Append(consumed_lines, layout),
    }
    if PurchaseStore(warehouse).is_current:
        changes |= _build_move_changes(
            warehouse,
            consumed_lines,
            UNIT_PURCHASES,
            ARCHIVED_PURCHASES,
            UNIT_DATE_LAYOUT,
        )
    warehouse.commit(changes)


@leaves_only_result
def restore_lines(warehouse: Warehouse, ledger: Ledger, cutoff: date) -> DataFrame:
    """Restore and return the archived lines needed by valuations on or after ``cutoff``.

    Never archives lines, and skips the write if there is nothing to restore.
    """
    if LINE_ARCHIVE.name not in warehouse:
        return ledger.lines.limit(0)
    archive = warehouse.read(LINE_ARCHIVE)
    # Archives created by earlier versions lack the unit and date columns.
    archived_purchases = (
        archive if "unit_id" in archive.columns else ledger.with_headers(archive)
    )
    purchases = union_all(
        [ledger.purchases, archived_purchases.selectExpr("*", "true AS archived")]
    )
    full_ledger = LedgerSubset(
        purchases, ledger.inventory, with_archive(warehouse, ledger).histories
    )
    required_purchases = assign_purchase_tiers(full_ledger, cutoff).filter(
        "archived AND tier = 'live'"
    )
    required_keys = materialize(required_purchases.select(*_LINE_KEY))
    candidates = prefilter_for_join(
        archive.select(*PURCHASE_LINE.columns), required_keys, _LINE_KEY
    )
    restored_lines = materialize(candidates.join(required_keys, _LINE_KEY, "left_semi"))
    if restored_lines.isEmpty():
        return restored_lines
    layout = _line_layout(warehouse)
    changes = _build_move_changes(
        warehouse, restored_lines, LINE_ARCHIVE.name, PURCHASE_LINE.name, layout
    )
    if PurchaseStore(warehouse).is_current:
        changes |= _build_move_changes(
            warehouse,
            restored_lines,
            ARCHIVED_PURCHASES,
            UNIT_PURCHASES,
            UNIT_DATE_LAYOUT,
        )
    warehouse.commit(changes)
    return restored_lines


def _line_layout(warehouse: Warehouse) -> Layout | None:
    """Return the line id layout if a purchase store exists, as ongoing loads look up lines by id."""
    return LEDGER_LAYOUTS[PURCHASE_LINE] if UNIT_PURCHASES in warehouse else None


def _build_move_changes(
    warehouse: Warehouse,
    lines: DataFrame,
    source: str,
    target: str,
    layout: Layout | None,
) -> dict[str, Change]:
    """Build the changes that move rows with the ids in ``lines`` from ``source`` to ``target``."""
    candidates, unmatched = split_by_bloom_filter(
        warehouse.read(source), lines, _LINE_KEY
    )
    columns = warehouse.read(target if target in warehouse else source).columns
    return {
        source: Replace(
            unmatched.unionByName(candidates.join(lines, _LINE_KEY, "left_anti")),
            layout,
        ),
        target: Append(
            candidates.join(lines, _LINE_KEY, "left_semi").select(*columns), layout
        ),
    }
