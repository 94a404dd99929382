"""Table access helpers and default parameters shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.ledger import LedgerSubset, Ledger
from stockval.maintenance.loading import create_missing_tables
from stockval.maintenance.purchases import PurchaseStore
from stockval.schema import Feed, Table
from stockval.sources.catalog import read_catalog_table
from stockval.sources.deliveries import Delivery, discover_new_files
from stockval.sources.parquet import read_table
from stockval.sources.scratch import new_scratch_path
from stockval.sources.warehouse import Replace, Warehouse
from stockval.streaming.tables import StreamTables, validate_ledger_generation

# A ``data_dir`` with this prefix refers to a Spark catalog database instead of a directory.
CATALOG_PREFIX = "catalog:"

DEFAULT_UNIT = 1
STOCKTAKE_DATE = date(2023, 12, 8)

Reader = Callable[[Table], DataFrame]


def _reader_with_fallback(warehouse: Warehouse, fallback: Reader) -> Reader:
    return lambda table: (
        warehouse.read(table) if table.name in warehouse else fallback(table)
    )


def _find_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    if data_dir.startswith(CATALOG_PREFIX):
        return None
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.exists else None


def open_tables(spark: SparkSession, data_dir: str) -> Reader:
    """Return a reader that loads tables from ``data_dir`` with their declared schemas."""
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir.removeprefix(CATALOG_PREFIX)
        return lambda table: read_catalog_table(
            spark, f"{database}.{table.name}", table
        )
    return _reader_with_fallback(
        Warehouse(spark, data_dir), lambda table: read_table(spark, data_dir, table)
    )


def open_ledger(
    spark: SparkSession, data_dir: str, overrides: Warehouse | None = None
) -> Ledger:
    """Open the ledger in ``data_dir``, preferring any tables present in ``overrides``."""
    read = open_tables(spark, data_dir)
    return Ledger.from_reader(
        read if overrides is None else _reader_with_fallback(overrides, read)
    )


def open_for_valuation(spark: SparkSession, data_dir: str) -> Ledger | LedgerSubset:
    """Open the purchases and counts in ``data_dir``, using its purchase store if up to date."""
    warehouse = _find_warehouse(spark, data_dir)
    if warehouse and PurchaseStore(warehouse).is_current:
        return PurchaseStore(warehouse).ledger()
    return open_ledger(spark, data_dir)


def open_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    read = open_tables(spark, data_dir)
    return {feed: read(feed) for feed in feeds}


def open_delivery(warehouse: Warehouse, data_dir: str, *feeds: Feed) -> Delivery:
    """Return the input to load into ``warehouse``: new feed files, or full catalog tables."""
    if data_dir.startswith(CATALOG_PREFIX):
        return Delivery(open_feeds(warehouse.spark, data_dir, *feeds))
    return discover_new_files(warehouse, data_dir, feeds)


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def open_stream_tables(
    spark: SparkSession,
    stream_name: str,
    ledger: str,
    root: str | None,
    *required_tables: Table,
) -> Warehouse:
    """Open a stream's output tables at ``root``, or else inside ``ledger`` if it is a warehouse.

    Raises ``ValueError`` if any of ``required_tables`` was cleared by a reset and not reloaded.
    The stream would otherwise consume its input files against an empty table.
    """
    ledger_store = _find_warehouse(spark, ledger)
    if ledger_store is None:
        return open_warehouse(spark, root)
    if cleared_tables := [
        table.name for table in required_tables if ledger_store.is_cleared(table.name)
    ]:
        raise ValueError(
            f"{cleared_tables[0]} has not been loaded since {ledger} was reset"
        )
    if root is None:
        return StreamTables(ledger_store, stream_name)
    output_store = Warehouse(spark, root)
    if output_store.root != ledger_store.root:
        validate_ledger_generation(output_store, ledger_store)
    return output_store


def open_working_copy(
    spark: SparkSession, data_dir: str, root: str | None, *tables: Table
) -> Warehouse:
    """Open the warehouse at ``root``, copying any missing ``tables`` from ``data_dir``."""
    warehouse = open_warehouse(spark, root)
    create_missing_tables(warehouse, tables, open_tables(spark, data_dir))
    return warehouse


def publish(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a result table with ``df`` and read it back."""
    warehouse.commit({table_name: Replace(df)})
    return warehouse.read(table_name)
