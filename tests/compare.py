"""Helpers to compare DataFrames with expected rows or with a job's reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from stockval.plans.sql import render_job_sql
from tests.tables import INPUT_TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_scanned_partitions(df: DataFrame) -> set[str]:
    """Return the parent directory names of all files that remain after partition pruning."""
    partition_dirs = set()
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.nodeName().startswith("Scan parquet"):
            file_partitions = scan.inputRDD().filePartitions()
            for partition in (
                file_partitions.apply(i) for i in range(file_partitions.size())
            ):
                partition_dirs |= {
                    file.toPath().getParent().getName() for file in partition.files()
                }
    return partition_dirs


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality: floats to a relative tolerance of 1e-9, other values exactly."""
    actual, expected = list(actual), list(expected)

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )
    if any("float" in row for row in actual_counts):
        assert extract_floats(actual) == pytest.approx(
            extract_floats(expected), rel=1e-9
        )


def run_reference_sql(
    job: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a job's reference SQL in DuckDB and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        result = connection.sql(render_job_sql(job))
        dtypes = (str(dtype).lower() for dtype in result.types)
        columns = zip(
            result.columns, (SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes)
        )
        return list(columns), result.fetchall()


def assert_matches_reference(result: DataFrame, job: str, data_dir: str) -> int:
    """Assert that a job's schema and rows match its reference SQL, and return the row count."""
    expected_dtypes, expected_rows = run_reference_sql(job, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} differ from {expected_dtypes}"
    assert_same_rows(collect_rows(result), expected_rows)
    return len(expected_rows)
