"""SparkSession setup and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("stockval")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate used for join planning, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], tables: Iterable[Key]
) -> dict[Key, Result]:
    """Run a Spark action on several tables concurrently, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = {
            table: pool.submit(copy_context().run, inherit_properties(action), table)
            for table in tables
        }
        return {table: future.result() for table, future in futures.items()}
