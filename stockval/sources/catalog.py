"""Expose the ledger and its worklist as Spark catalog tables for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stockval.schema import STORED_TABLES, Table
from stockval.sources.external import from_rows
from stockval.sources.folder import Folder
from stockval.sources.parquet import write_folder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_catalog_table(spark: SparkSession, name: str, table: Table) -> DataFrame:
    """Refresh and read the catalog table or view ``name``, conformed to the schema of ``table``."""
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*table.columns).to(table.schema)


def overwrite_catalog_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Create or overwrite a catalog table with ``df`` and return the resulting table.

    Data is written to a new folder under the database location before the table location is
    switched to it. Readers see either the old or the new data, and no files are deleted.
    """
    spark = df.sparkSession
    qualified_name = f"{database}.{name}"
    exists = spark.catalog.tableExists(qualified_name)
    if exists and spark.table(qualified_name).dtypes != df.dtypes:
        raise ValueError(f"{qualified_name} exists with other columns")
    folder = (
        f"{unquote(spark.catalog.getDatabase(database).locationUri)}/{uuid.uuid4().hex}"
    )
    write_folder(df, folder)
    if exists:
        spark.sql(
            f"ALTER TABLE IDENTIFIER({_quote_sql_string(qualified_name)}) SET LOCATION {_quote_sql_string(folder)}"
        )
    else:
        spark.catalog.createTable(qualified_name, folder, "parquet", df.schema)
    return spark.table(qualified_name)


@dataclass(frozen=True)
class CatalogTables:
    """Four external Parquet tables in ``database``, stored under ``location``.

    Truncating a table points it at a new folder, and dropping it removes only its catalog entry.
    Both take effect immediately and delete no files.

    If ``buckets`` is set, headers and lines are bucketed by header ID so they join without a
    shuffle. This improves performance unless individual purchase documents are very large.
    """

    spark: SparkSession
    database: str
    location: str
    buckets: int | None = None

    def __post_init__(self) -> None:
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain database name")

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        location = _quote_sql_string(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in STORED_TABLES:
            if not self.exists(table):
                self.spark.sql(
                    f"""CREATE TABLE IF NOT EXISTS {self._name(table)} ({table.schema.toDDL()})
                    USING parquet {self._layout(table)}
                    LOCATION {_quote_sql_string(self._new_folder(table))}"""
                )

    def empty(self) -> None:
        """Truncate the tables, preserving their schemas."""
        for table in STORED_TABLES:
            location = _quote_sql_string(self._new_folder(table))
            self.spark.sql(f"ALTER TABLE {self._name(table)} SET LOCATION {location}")

    def drop(self) -> None:
        """Drop the tables if they exist."""
        for table in STORED_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self._name(table))

    def insert(self, table: Table, df: DataFrame) -> None:
        df.select(*table.columns).write.insertInto(self._name(table))

    def insert_values(self, table: Table, rows: Iterable[Sequence[object]]) -> None:
        """Insert literal rows, coerced to the table's types."""
        self.insert(table, from_rows(self.spark, table, rows))

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _layout(self, table: Table) -> str:
        if self.buckets is None or "purchase_header_id" not in table.columns:
            return ""
        return f"CLUSTERED BY (purchase_header_id) INTO {self.buckets:d} BUCKETS"

    def _new_folder(self, table: Table) -> str:
        path = f"{self.location}/{table.name}-{uuid.uuid4().hex}"
        Folder(self.spark, path).create()
        return path
