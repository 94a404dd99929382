"""The stock ledger: purchase headers, purchase lines and stock counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.ordered import OrderedGroups
from stockval.operators.rows import broadcast_if_small, prefilter_by_values
from stockval.operators.tiebreaks import (
    with_daily_document_rank,
    nullify_unneeded_line_ids,
)
from stockval.schema import (
    HISTORY_KEY,
    LAYER_ORDER,
    LEDGER_TABLES,
    PURCHASE_LINE,
    Table,
)
from stockval.session import estimate_size_bytes, fits_broadcast
from stockval.sources.scratch import materialize

HISTORIES = OrderedGroups(HISTORY_KEY, LAYER_ORDER)

# Shortening ids takes an extra pass, which is not worthwhile below about a million lines.
MIN_BYTES_FOR_SHORT_IDS = 32 * 2**20


@dataclass(frozen=True)
class LedgerSubset:
    """A subset of complete histories, with lines joined to headers. Valued like a ``Ledger``."""

    purchases: DataFrame
    inventory: DataFrame
    known_histories: OrderedGroups | None = None

    @cached_property
    def histories(self) -> OrderedGroups:
        return self.known_histories or HISTORIES.cut_for(self.purchases)

    def for_unit(self, unit_id: int) -> LedgerSubset:
        in_unit = F.col("unit_id") == unit_id
        return LedgerSubset(
            self.purchases.filter(in_unit), self.inventory.filter(in_unit)
        )

    def at_start_of(self, day: date) -> LedgerSubset:
        business_date = F.col("business_date")
        return replace(
            self,
            purchases=self.purchases.filter(business_date < day),
            inventory=self.inventory.filter(business_date <= day),
        )

    def narrowed_to(self, keys_df: DataFrame) -> LedgerSubset:
        return LedgerSubset(
            _filter_rows(self.purchases, keys_df), _filter_rows(self.inventory, keys_df)
        )

    def unit_excerpt(self, unit_id: int, day: date, items: DataFrame) -> LedgerSubset:
        return self.for_unit(unit_id).at_start_of(day).narrowed_to(items)

    def with_short_ids(self) -> LedgerSubset:
        """Return the subset unchanged, since joined purchases have no header table to rank."""
        return self


@dataclass(frozen=True)
class Ledger:
    """The three ledger tables, with the schemas declared in ``stockval.schema``."""

    headers: DataFrame
    lines: DataFrame
    inventory: DataFrame

    @classmethod
    def from_reader(cls, read_table: Callable[[Table], DataFrame]) -> Ledger:
        """Build a ledger by calling ``read_table`` with each table definition."""
        return cls(*(read_table(table) for table in LEDGER_TABLES))

    @property
    def tables(self) -> dict[Table, DataFrame]:
        return dict(
            zip(LEDGER_TABLES, (self.headers, self.lines, self.inventory), strict=True)
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Lines joined with their header's unit and date. Lines without a header are excluded."""
        return self.with_headers(self.lines)

    @cached_property
    def headerless_lines(self) -> DataFrame:
        """Lines with no matching header. Shares a shuffle with ``purchases`` in the same query."""
        has_header_id = F.isnotnull("purchase_header_id")
        header_ids = self.headers.selectExpr("purchase_header_id", "true AS known")
        unmatched_lines = join_headers(
            self.lines.filter(has_header_id), header_ids, "left"
        ).filter("known IS NULL")
        return self.lines.filter(~has_header_id).unionByName(
            unmatched_lines.drop("known")
        )

    @cached_property
    def priced_receipts(self) -> DataFrame:
        """Purchases usable for pricing: those with both a positive quantity and a positive cost."""
        return self.purchases.filter("quantity > 0 AND cost > 0")

    @cached_property
    def histories(self) -> OrderedGroups:
        """Purchases grouped by unit and item in layer order, with long histories split into slices."""
        return HISTORIES.cut_for(self.lines, self.with_headers)

    def with_headers(self, lines: DataFrame) -> DataFrame:
        """Inner join ``lines`` to this ledger's headers to add the unit and date."""
        return join_headers(lines, self.headers)

    def for_unit(self, unit_id: int) -> Ledger:
        """Filter purchases and counts to one unit. Other units' lines are dropped as they are read,
        unless this unit has too many headers to broadcast."""
        in_unit = F.col("unit_id") == unit_id
        headers = broadcast_if_small(self.headers.filter(in_unit))
        return replace(self, headers=headers, inventory=self.inventory.filter(in_unit))

    def at_start_of(self, day: date) -> Ledger:
        """Return the ledger as of the start of ``day``. Counts apply at the start of their day."""
        business_date = F.col("business_date")
        return replace(
            self,
            headers=self.headers.filter(business_date < day),
            inventory=self.inventory.filter(business_date <= day),
        )

    def receipts_only(self) -> Ledger:
        """Filter out returns and zero-quantity lines."""
        return replace(self, lines=self.lines.filter("quantity > 0"))

    def narrowed_to(self, keys_df: DataFrame) -> Ledger:
        """Prefilter the ledger to the items, and any units, in ``keys_df``. Others may remain."""
        headers, lines, inventory = (
            _filter_rows(df, keys_df) for df in self.tables.values()
        )
        if headers is not self.headers:
            headers = broadcast_if_small(headers)
        return Ledger(headers, lines, inventory)

    def unit_excerpt(self, unit_id: int, day: date, items: DataFrame) -> LedgerSubset:
        """Return the subset needed to value ``items`` for one unit on one day.

        Lines are scanned at most twice, and the first scan reads only the item column. If it shows
        that a history may need slicing, the unit's purchases are materialized and sized from that copy.
        """
        unit_ledger = self.for_unit(unit_id).at_start_of(day).narrowed_to(items)
        if HISTORIES.could_need_cuts(self.lines):
            return LedgerSubset(
                materialize(unit_ledger.purchases), unit_ledger.inventory
            )
        return LedgerSubset(unit_ledger.purchases, unit_ledger.inventory, HISTORIES)

    def with_short_ids(self) -> Ledger | LedgerSubset:
        """Shorten purchase ids, preserving layer order, for results that do not expose those ids.

        In a large ledger, each header id is replaced by the document's rank within its unit and day,
        and a line id is kept only where the item may appear more than once on the document.
        """
        if estimate_size_bytes(self.lines) < MIN_BYTES_FOR_SHORT_IDS:
            return self
        lines = nullify_unneeded_line_ids(self.lines)
        headers = with_daily_document_rank(self.headers)

        def join_ranked_headers(lines_df: DataFrame) -> DataFrame:
            joined = join_headers(lines_df, headers)
            return joined.withColumn("purchase_header_id", F.col("place")).drop("place")

        return LedgerSubset(
            join_ranked_headers(lines),
            self.inventory,
            HISTORIES.cut_for(lines, join_ranked_headers),
        )


def join_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their headers, encoding line ids compactly if the join may need a shuffle."""
    if fits_broadcast(headers):
        return lines.join(headers, "purchase_header_id", how)
    joined = encode_ids(lines, PURCHASE_LINE.key).join(
        headers, "purchase_header_id", how
    )
    return decode_ids(joined, PURCHASE_LINE.key)


def _filter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    for column in HISTORY_KEY:
        if column in df.columns and column in keys_df.columns:
            df = prefilter_by_values(df, keys_df, column)
    return df
