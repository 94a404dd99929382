"""Helpers for building small input tables in tests."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockval.ledger import Ledger
from stockval.schema import (
    FEEDS,
    INVENTORY,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    STORED_TABLES,
    VALUATION_REQUEST,
    WORKLIST_FEED,
    Table,
)

INPUT_TABLES = (*STORED_TABLES, *FEEDS, WORKLIST_FEED, VALUATION_REQUEST)

Tables = Mapping[Table, list[tuple]]


def guid(number: int) -> str:
    """Return a deterministic GUID that sorts by ``number`` and contains hex letters."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def received_at(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def to_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def append_file(data_dir: Path | str, table: Table, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to ``data_dir``, leaving those missing from ``tables`` empty."""
    for table in INPUT_TABLES:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


class LedgerBuilder:
    """Builds ledger rows. Purchases added later get higher ids, so rank as newer within a day."""

    def __init__(self) -> None:
        self.tables: dict[Table, list[tuple]] = defaultdict(list)

    def document(self, unit: int, day: date) -> str:
        header_id = guid(len(self.tables[PURCHASE_HEADER]))
        self.tables[PURCHASE_HEADER].append((header_id, unit, day))
        return header_id

    def line(self, header_id: str, item_id: int, quantity: object, cost: object) -> str:
        line_id = guid(10**6 + len(self.tables[PURCHASE_LINE]))
        row = (line_id, header_id, item_id, Decimal(str(quantity)), Decimal(str(cost)))
        self.tables[PURCHASE_LINE].append(row)
        return line_id

    def buy(
        self, item_id: int, day: date, quantity: object, cost: object, unit: int = 1
    ) -> str:
        return self.line(self.document(unit, day), item_id, quantity, cost)

    def count(
        self, item_id: int, day: date, quantity: object, cost: object = 0, unit: int = 1
    ) -> None:
        self.tables[INVENTORY].append(
            (unit, day, item_id, Decimal(str(quantity)), Decimal(str(cost)))
        )

    def ledger(self, spark: SparkSession) -> Ledger:
        return Ledger.from_reader(lambda table: frame(spark, table, self.tables[table]))
