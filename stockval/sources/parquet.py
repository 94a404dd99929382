"""Parquet I/O for a data directory with one ``NAME.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockval.schema import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def write_folder(
    rows: DataFrame, folder: str, partition_by: str | None = None, **options: object
) -> None:
    """Write a new Parquet folder using Zstandard, which, unlike Snappy, halves the size of GUIDs."""
    rows.write.options(**options).parquet(
        folder, partitionBy=partition_by, compression="zstd"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive."""
    # By default, Spark skips new files that are over a week older than the latest file.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")
