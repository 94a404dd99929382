"""Lookup tables for stream-static joins, with a read cost that scales with the micro-batch.

The first micro-batch of a run reads the source tables directly, since it may be the only one. The
second writes a temporary copy clustered by the lookup key, and from then on each micro-batch reads
only the pages that contain its keys. ``release`` deletes the copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from stockval.ledger import LedgerSubset, Ledger
from stockval.operators.rows import semi_join
from stockval.schema import HISTORY_KEY
from stockval.sources.layout import Layout
from stockval.sources.scratch import temporary_folder
from stockval.sources.warehouse import Replace, Warehouse


class StaticTable:
    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self._rows = rows
        self._key = key
        self._used = False
        self._copy: Warehouse | None = None
        self._cleanup = ExitStack()

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in ``batch``."""
        already_used, self._used = self._used, True
        return self.pages_of(batch) if already_used else self._rows

    def pages_of(self, batch: DataFrame) -> DataFrame:
        if self._copy is None:
            spark = self._rows.sparkSession
            temp_warehouse = Warehouse(
                spark, self._cleanup.enter_context(temporary_folder(spark, "lookup"))
            )
            temp_warehouse.commit({"rows": Replace(self._rows, Layout(self._key))})
            self._copy = temp_warehouse
        return self._copy.read("rows", near=batch)

    def release(self) -> None:
        self._copy, self._used = None, False
        self._cleanup.close()


class StaticLedger:
    """A ledger lookup that computes the line-header join and the history slices only once."""

    def __init__(self, ledger: Ledger | LedgerSubset) -> None:
        self._ledger, self._used = ledger, False
        self._tables = [
            StaticTable(df, HISTORY_KEY) for df in (ledger.purchases, ledger.inventory)
        ]

    def near(self, batch: DataFrame) -> Ledger | LedgerSubset:
        """Return a ledger containing at least the histories that occur in ``batch``."""
        already_used, self._used = self._used, True
        if not already_used:
            return self._ledger.narrowed_to(batch)
        filtered_tables = (
            semi_join(table.pages_of(batch), batch, HISTORY_KEY)
            for table in self._tables
        )
        return LedgerSubset(*filtered_tables, self._ledger.histories.limited_to(batch))

    def release(self) -> None:
        self._used = False
        for table in self._tables:
            table.release()
