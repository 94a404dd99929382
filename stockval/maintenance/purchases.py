"""Purchases clustered by unit and date, so one unit can be valued without scanning the others.

Ledger lines reference only their header, so finding one unit's lines requires a full scan.
``unit_purchase`` materializes the line-header join. Lines whose header has not arrived yet are
stored in ``headerless_line`` and looked up by header id when it does. ``archived_purchase`` is the
same join for archived lines.

These tables are updated in the same commit as the ledger, so they stay consistent with it after any
interruption, repeated load, archiving or reset. They become stale only when a job overwrites the
header or line table, and are then not used until rebuilt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockval.ledger import LedgerSubset
from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.rows import (
    prepare_skewed_lookup,
    semi_join,
    prefilter_for_join,
    union_all,
)
from stockval.schema import (
    INVENTORY,
    LAYER_ORDER,
    LEDGER_TYPES,
    LINE_ARCHIVE,
    PURCHASE_HEADER,
    PURCHASE_LINE,
)
from stockval.sources.layout import Layout
from stockval.sources.scratch import materialize, temporary_stages
from stockval.sources.warehouse import Append, Change, Replace, Warehouse

UNIT_PURCHASES = "unit_purchase"
HEADERLESS_LINES = "headerless_line"
ARCHIVED_PURCHASES = "archived_purchase"

UNIT_DATE_LAYOUT = Layout(("unit_id",), order=LAYER_ORDER, page_rows=1000)
HEADER_KEY_LAYOUT = Layout(PURCHASE_HEADER.key)

_HEADER_KEY = list(PURCHASE_HEADER.key)
_VALUATION_INPUT_TABLES = (UNIT_PURCHASES, INVENTORY.name)


@dataclass(frozen=True, kw_only=True)
class StoredLedger(LedgerSubset):
    """All stored purchases and counts. Filtering by unit prunes the scan to those units' data."""

    warehouse: Warehouse

    def for_unit(self, unit_id: int) -> LedgerSubset:
        unit_df = self.warehouse.spark.sql("SELECT :id AS unit_id", {"id": unit_id})
        return self._near(unit_df).for_unit(unit_id)

    def narrowed_to(self, keys_df: DataFrame) -> LedgerSubset:
        subset = self._near(keys_df) if "unit_id" in keys_df.columns else super()
        return subset.narrowed_to(keys_df)

    def _near(self, units: DataFrame) -> LedgerSubset:
        return LedgerSubset(
            *(self.warehouse.read(name, near=units) for name in _VALUATION_INPUT_TABLES)
        )


@dataclass(frozen=True)
class PurchaseStore:
    """The denormalized purchase tables for the ledger in ``warehouse``."""

    warehouse: Warehouse

    @property
    def is_current(self) -> bool:
        return self.warehouse.is_as_recent(
            UNIT_PURCHASES, [PURCHASE_HEADER, PURCHASE_LINE]
        )

    @temporary_stages()
    def build(self) -> None:
        """Build the store from all ledger purchases, unless it is already up to date."""
        if self.is_current:
            return
        lines, headers = map(self.warehouse.read, (PURCHASE_LINE, PURCHASE_HEADER))
        changes = _route_lines(
            encode_ids(lines).join(encode_ids(headers), _HEADER_KEY, "left"), Replace
        )
        if LINE_ARCHIVE.name in self.warehouse:
            archived_lines = self.warehouse.read(LINE_ARCHIVE).select(
                *PURCHASE_LINE.columns
            )
            archived_purchases = archived_lines.join(headers, _HEADER_KEY)
            changes[ARCHIVED_PURCHASES] = Replace(
                archived_purchases.select(*LEDGER_TYPES), UNIT_DATE_LAYOUT
            )
        self.warehouse.commit(changes)

    def additions(self, headers: DataFrame, lines: DataFrame) -> dict[str, Change]:
        """Build the store changes to commit together with new ``headers`` and ``lines``.

        Each header is loaded only once, so the orphan lines it matches do not need to be deleted
        from ``headerless_line``.
        """
        stored_headers = prefilter_for_join(
            self.warehouse.read(PURCHASE_HEADER, near=lines), lines, _HEADER_KEY
        )
        known_headers = headers.unionByName(
            semi_join(stored_headers, lines, _HEADER_KEY)
        )
        joined_lines = encode_ids(lines).join(
            prepare_skewed_lookup(encode_ids(known_headers)), _HEADER_KEY, "left"
        )
        matched_orphans = self.warehouse.read(HEADERLESS_LINES, near=headers).join(
            headers, _HEADER_KEY
        )
        return _route_lines(
            joined_lines.unionByName(encode_ids(matched_orphans)), Append
        )

    def live_and_archived(self, near: DataFrame | None = None) -> DataFrame:
        """Return live and archived purchases for all units, or at least for those in ``near``."""
        table_names = (
            name
            for name in (UNIT_PURCHASES, ARCHIVED_PURCHASES)
            if name in self.warehouse
        )
        return union_all(self.warehouse.read(name, near=near) for name in table_names)

    def ledger(self) -> StoredLedger:
        if not self.is_current:
            raise ValueError(
                f"the purchases stored in {self.warehouse.root} are not current"
            )
        return StoredLedger(
            *map(self.warehouse.read, _VALUATION_INPUT_TABLES), warehouse=self.warehouse
        )


def _route_lines(
    lines: DataFrame, change_type: type[Append | Replace]
) -> dict[str, Change]:
    """Decode ids, then route lines with a header to the store and the rest to ``headerless_line``."""
    lines = decode_ids(materialize(lines.select(*LEDGER_TYPES)))
    orphan_lines = lines.filter("unit_id IS NULL").select(*PURCHASE_LINE.columns)
    return {
        UNIT_PURCHASES: change_type(
            lines.filter("unit_id IS NOT NULL"), UNIT_DATE_LAYOUT
        ),
        HEADERLESS_LINES: change_type(orphan_lines, HEADER_KEY_LAYOUT),
    }
