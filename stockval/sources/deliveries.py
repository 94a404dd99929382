"""Feed file discovery for incremental warehouse loads.

``loaded_feed_file`` tracks every successfully loaded file. Files are recorded in the same commit as
their rows, so after an interruption each file is either fully loaded or will be rediscovered.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.operators.rows import union_all
from stockval.schema import Feed
from stockval.sources.folder import Folder
from stockval.sources.warehouse import Append, Change, Warehouse

LOADED_FILES = "loaded_feed_file"


@dataclass(frozen=True)
class Delivery:
    """Raw feed ``rows`` to load and their source ``files``, if any."""

    rows: Mapping[Feed, DataFrame]
    files: DataFrame | None = None
    is_new: bool = True

    @property
    def receipt(self) -> dict[str, Change]:
        """The change that marks the files as loaded."""
        return {} if self.files is None else {LOADED_FILES: Append(self.files)}


def discover_new_files(
    warehouse: Warehouse, folder: str, feeds: Sequence[Feed]
) -> Delivery:
    """Find new files for ``feeds`` in ``folder`` without opening previously loaded ones.

    A feed is a ``NAME.parquet`` file or a folder of that name, searched recursively. At least one
    feed must be present. Producers should prefix file names with ``_`` or ``.`` until the write is
    complete. A file whose size or modification time has changed is treated as new. This is safe
    because loads detect rows that were already ingested.
    """
    spark = warehouse.spark
    available_feeds = [
        feed for feed in feeds if Folder(spark, folder).holds(f"{feed.name}.parquet")
    ]
    if not available_feeds:
        raise FileNotFoundError(
            f"{folder} holds none of {', '.join(f.name for f in feeds)}"
        )
    files_df = union_all(
        _list_feed_files(spark, folder, feed) for feed in available_feeds
    )
    if LOADED_FILES in warehouse:
        files_df = files_df.join(
            warehouse.read(LOADED_FILES), files_df.columns, "left_anti"
        )
    # Safe to collect: Spark gathers file paths on the driver to plan a scan anyway.
    new_files = files_df.toArrow()

    def read_feed(feed: Feed) -> DataFrame:
        paths = (
            file["path"] for file in new_files.to_pylist() if file["feed"] == feed.name
        )
        return spark.read.schema(feed.schema).parquet(*map(_escape_glob, paths))

    new_files_df = spark.createDataFrame(new_files).coalesce(1)
    return Delivery(
        {feed: read_feed(feed) for feed in feeds},
        new_files_df,
        is_new=new_files.num_rows > 0,
    )


def _list_feed_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.load(f"{folder}/{feed.name}.parquet")
        .select(F.lit(feed.name), "path", "length", "modificationTime")
        .toDF("feed", "path", "bytes", "modified_at")
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
