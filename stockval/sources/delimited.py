"""Read and write ledger tables as folders of CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from stockval.schema import Table
from stockval.sources.external import EXTERNAL_COLUMNS, from_external, to_external

# Use an explicit null marker. Otherwise a null in a single-column table would be written as a
# blank line, which CSV readers skip.
CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "NULL"}


def write_delimited(df: DataFrame, folder: str, table: Table) -> None:
    """Write a table to a new subfolder of ``folder``. An existing export is never overwritten."""
    to_external(df, table).write.options(**CSV_OPTIONS).csv(f"{folder}/{table.name}")


def read_delimited(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an exported table. A header mismatch or malformed value fails the job."""
    schema = StructType(
        [StructField(EXTERNAL_COLUMNS[f.name], f.dataType) for f in table.schema]
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, enforceSchema="false", mode="FAILFAST"
    )
    return from_external(reader.csv(f"{folder}/{table.name}"), table)
