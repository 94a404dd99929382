"""Working folders on the storage that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from stockval.session import Key, run_concurrently
from stockval.sources.folder import Folder
from stockval.sources.parquet import write_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _create_local_temp_folder() -> str:
    """Create the fallback scratch folder for local mode. It is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="stockval-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path accessible to all executors, without creating the folder."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _create_local_temp_folder()
    return f"{root.rstrip('/')}/stockval/{purpose}-{uuid.uuid4().hex}"


class _ScratchFolder(Folder):
    """A folder with a unique generated path, so cleanup cannot delete pre-existing data."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, new_scratch_path(spark, purpose))

    def remove(self) -> None:
        self._files.delete(self._path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete the folder on exit."""
    folder = _ScratchFolder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


class _Stage(_ScratchFolder):
    """An intermediate result materialized as Parquet."""

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(rows.sparkSession, "stage")
        write_folder(rows, self.path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.path)


_TEMPORARY_STAGES: ContextVar[list[_Stage]] = ContextVar("temporary_stages")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and survive executor loss."""
    stage = _Stage(rows)
    _TEMPORARY_STAGES.get([]).append(stage)
    return stage.rows


def materialize_all(tables: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Materialize one or more DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, lambda table: materialize(tables[table]), tables)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Track the results materialized within this context and delete them on exit."""
    stages: list[_Stage] = []
    token = _TEMPORARY_STAGES.set(stages)
    try:
        yield
    finally:
        _TEMPORARY_STAGES.reset(token)
        for stage in stages:
            stage.remove()


def leaves_only_result(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``step`` to materialize its output and delete its intermediate results."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_stages = _TEMPORARY_STAGES.get([])
        with temporary_stages():
            result_df = step(*args, **kwargs)
            stages = _TEMPORARY_STAGES.get()
            result_stage = next(
                (stage for stage in stages if stage.rows is result_df), None
            ) or _Stage(result_df)
            stages[:] = [stage for stage in stages if stage is not result_stage]
        outer_stages.append(result_stage)
        return result_stage.rows

    return wrapper
