"""Helpers to count the rows a job scans and the staging directories it leaves in scratch space."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockval import Warehouse
from stockval.sources.scratch import SHARED_FOLDER_SETTING


def rows_scanned(frame: DataFrame) -> int:
    """Return the number of rows a query's Parquet scans decode after all pruning."""
    total = 0
    leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.nodeName().startswith("Scan parquet"):
            (
                scan.executeColumnar() if scan.supportsColumnar() else scan.execute()
            ).count()
            total += scan.metrics().apply("numOutputRows").value()
    return total


class ReadTrackingWarehouse(Warehouse):
    """A warehouse that records every table read."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.reads: dict[str, list[DataFrame]] = defaultdict(list)

    def read(self, table, *, near=None) -> DataFrame:
        df = super().read(table, near=near)
        self.reads[getattr(table, "name", table)].append(df)
        return df

    def rows_read(self) -> dict[str, int]:
        return {
            name: sum(map(rows_scanned, reads)) for name, reads in self.reads.items()
        }


def create_session_with_scratch_dir(
    spark: SparkSession, scratch_dir: Path
) -> SparkSession:
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        SHARED_FOLDER_SETTING, str(scratch_dir)
    )
    return session


def count_staging_dirs(scratch_dir: Path) -> int:
    return len(list(scratch_dir.glob("stockval/stage-*")))
