"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so an interrupted job could leave headers without their lines.
To prevent this, a job writes new folders under ``data/`` and then publishes one small manifest
under ``commits/`` listing the folders of every table. Readers use the latest manifest.

Files are never overwritten or deleted, so a DataFrame read before a commit remains valid.
Only one writer is supported at a time; on a commit conflict, the job fails without publishing.

Each table retains the ``layout`` it was created with, so jobs can look up rows by the layout key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockval.operators.ids import decode_ids
from stockval.operators.rows import first_per_key, upsert_rows, union_all
from stockval.schema import Table
from stockval.session import run_concurrently
from stockval.sources.folder import Folder
from stockval.sources.layout import Layout
from stockval.sources.parquet import write_folder

# Each change writes only its own rows to a new folder. To keep reads fast during a long-running
# stream, this many folders at the same compaction level are compacted into one.
FOLDERS_PER_MERGE = 8
_COMPACTED_SUFFIX = "-merged"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame
    layout: Layout | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame
    layout: Layout | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, which must be unique by ``key``, into the table.

    Rows with the same ``key`` must also have the same layout key.
    """

    rows: DataFrame
    key: Sequence[str]
    layout: Layout | None = None


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _TableManifest:
    """A table's data locations. Later ``upserts`` override earlier ones and the base ``folders``."""

    schema: str
    folders: list[str]
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    layout: Layout | None = None
    version: int = 0

    @classmethod
    def parse(cls, entry: dict) -> _TableManifest:
        return cls(**entry | {"layout": entry["layout"] and Layout(**entry["layout"])})


class Warehouse:
    """A snapshot of the tables under ``root``, taken on open and updated by its own commits.

    ``generation`` counts how many times the warehouse has been cleared. External state that must
    stay consistent with the tables, such as a streaming checkpoint, is scoped to one generation.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = 0
        self._commits = Folder(spark, f"{self.root}/commits")
        self._version = 0
        self._tables: dict[str, _TableManifest] = {}
        self._progress: dict[str, int] = {}
        self._parts: dict[str, DataFrame] = {}
        if commit_files := self._commits.names():
            self._adopt(json.loads(self._commits.read(commit_files[-1])))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def exists(self) -> bool:
        return self._version > 0

    def reload(self) -> None:
        """Refresh the snapshot with new commits from other jobs."""
        while self._commits.holds(next_commit_file := f"{self._version + 1:012d}.json"):
            self._adopt(json.loads(self._commits.read(next_commit_file)))

    def is_cleared(self, name: str) -> bool:
        """Return whether a table has had no writes since ``clear`` truncated it."""
        return name in self and not self._tables[name].folders

    def is_as_recent(self, name: str, sources: Iterable[Table]) -> bool:
        """Return whether a table exists and no source has changed since its last update."""
        source_versions = (
            self._tables[table.name].version for table in sources if table.name in self
        )
        return name in self and self._tables[name].version >= max(
            source_versions, default=0
        )

    def progress(self, task: str) -> int | None:
        """Return the last committed progress marker for ``task``, such as a micro-batch ID."""
        return self._progress.get(task)

    def read(self, table: Table | str, *, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally using the layout keys in ``near`` for data skipping.

        With ``near``, the result includes all rows matching those keys and may include others.
        """
        name = table if isinstance(table, str) else table.name
        if name not in self:
            raise KeyError(f"there is no table {name} in {self.root}")
        manifest, predicate = self._tables[name], None
        if near is not None and manifest.layout:
            schema = StructType.fromDDL(manifest.schema)
            key_schema = StructType([schema[column] for column in manifest.layout.key])
            predicate = manifest.layout.holding(
                near.select(*key_schema.names).to(key_schema)
            )
        base_df = self._load(manifest, manifest.folders, predicate)
        if not manifest.upserts:
            return base_df
        upsert_dfs = [
            self._load(manifest, [folder], predicate) for folder in manifest.upserts
        ]
        return upsert_rows(
            base_df, _deduplicate_upserts(upsert_dfs, manifest.key), manifest.key
        )

    def write_parts(
        self,
        df: DataFrame,
        partition_by: str,
        columns_by_value: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Write ``df`` partitioned by a column and return a DataFrame per requested partition.

        ``columns_by_value`` maps each partition value to the columns to read. Values must not need
        escaping in a path.

        The data is computed and written once. If this instance later commits a returned DataFrame
        to a table without a layout, the partition folder is reused instead of rewritten.
        """
        parent = f"parts-{uuid.uuid4().hex}"
        partition_dfs = {}
        write_folder(df, f"{self.root}/data/{parent}", partition_by)
        for value, columns in columns_by_value.items():
            folder = f"{parent}/{partition_by}={value}"
            partition_dir = Folder(self.spark, f"{self.root}/data/{folder}")
            partition_dir.create()
            partition_dfs[folder] = self.spark.read.schema(
                df.select(*columns).schema
            ).parquet(partition_dir.path)
        self._parts |= partition_dfs
        return list(partition_dfs.values())

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit ``changes`` and ``progress``, creating tables as needed."""
        manifests = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        self._publish(
            manifests, {**self._progress, **(progress or {})}, self.generation
        )

    def clear(self) -> None:
        """Truncate all tables, reset progress and start a new generation.

        Schemas and layouts are preserved. This is a no-op if nothing was written since the last
        clear.
        """
        has_stream_state = Folder(self.spark, f"{self.root}/streams").holds(
            str(self.generation)
        )
        if (
            has_stream_state
            or self._progress
            or not all(map(self.is_cleared, self._tables))
        ):
            empty_manifests = {
                name: replace(t, folders=[], upserts=[])
                for name, t in self._tables.items()
            }
            self._publish(empty_manifests, {}, self.generation + 1)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or incomplete writes, safe to delete when no job is running."""
        referenced = {
            f
            for manifest in self._tables.values()
            for f in manifest.folders + manifest.upserts
        }
        active_by_dir = {"data": set(referenced), "streams": {str(self.generation)}}
        for parent, partition in (
            folder.split("/") for folder in sorted(referenced) if "/" in folder
        ):
            active_by_dir["data"].add(parent)
            active_by_dir.setdefault(f"data/{parent}", {"_SUCCESS"}).add(partition)
        return [
            f"{self.root}/{subdir}/{folder}"
            for subdir in active_by_dir
            for folder in Folder(self.spark, f"{self.root}/{subdir}").names()
            if folder not in active_by_dir[subdir]
        ]

    def stream_folder(self, stream: str) -> str:
        """Return the path for a stream's external state, valid for this generation only."""
        return f"{self.root}/streams/{self.generation}/{stream}"

    def _publish(
        self,
        changed_tables: Mapping[str, _TableManifest],
        progress: Mapping[str, int],
        generation: int,
    ) -> None:
        version = self._version + 1
        tables = self._tables | {
            name: replace(t, version=version) for name, t in changed_tables.items()
        }
        snapshot = {
            "version": version,
            "generation": generation,
            "progress": progress,
            "tables": {name: asdict(manifest) for name, manifest in tables.items()},
        }
        self._commits.publish(f"{version:012d}.json", json.dumps(snapshot, indent=1))
        self._adopt(snapshot)

    def _adopt(self, snapshot: dict) -> None:
        self._version, self.generation = snapshot["version"], snapshot["generation"]
        self._progress = snapshot["progress"]
        self._tables = {
            name: _TableManifest.parse(entry)
            for name, entry in snapshot["tables"].items()
        }

    def _load(
        self,
        manifest: _TableManifest,
        folders: Sequence[str],
        predicate: Column | None = None,
    ) -> DataFrame:
        data_dir = f"{self.root}/data"
        paths = [f"{data_dir}/{folder}" for folder in folders]
        if not (manifest.layout and paths):
            return self.spark.read.schema(manifest.schema).parquet(*paths)
        schema = ", ".join(
            [manifest.schema, *(f"{column} int" for column in Layout.COLUMNS)]
        )
        for column in manifest.layout.kept_packed:
            schema = schema.replace(f"`{column}` string", f"`{column}` binary")
        df = self.spark.read.schema(schema).option("basePath", data_dir).parquet(*paths)
        df = (df if predicate is None else df.filter(predicate)).drop(
            "folder", *Layout.COLUMNS
        )
        return decode_ids(df, manifest.layout.kept_packed)

    def _save(
        self,
        name: str,
        manifest: _TableManifest,
        df: DataFrame,
        compaction_level: int = 0,
    ) -> str:
        for folder, partition_df in self._parts.items():
            if partition_df is df and not manifest.layout:
                return folder
        folder = f"{name}-{uuid.uuid4().hex}{_COMPACTED_SUFFIX * compaction_level}"
        write = write_folder
        if manifest.layout:
            # Hive-style partition names let Spark read all of a table's folders in one scan.
            folder = f"folder={folder}"
            write = manifest.layout.write
        write(df, f"{self.root}/data/{folder}")
        return folder

    def _write(self, name: str, change: Change) -> _TableManifest:
        manifest, df = self._tables.get(name), change.rows
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        if manifest is None or isinstance(change, Replace):
            layout = change.layout and change.layout.sized_for(self.spark)
            manifest = _TableManifest(schema, [], layout=layout)
        if schema != manifest.schema:
            raise ValueError(f"{name} has the columns {manifest.schema}, not {schema}")
        if not manifest.folders:
            return replace(manifest, folders=[self._save(name, manifest, df)])

        is_append = isinstance(change, Append)
        retained, to_compact, level = _plan_compaction(
            manifest.folders[1:] if is_append else manifest.upserts
        )
        dfs = [*(self._load(manifest, [folder]) for folder in to_compact), df]
        if is_append:
            new_folder = self._save(name, manifest, union_all(dfs), level)
            return replace(
                manifest, folders=[manifest.folders[0], *retained, new_folder]
            )
        new_folder = self._save(
            name, manifest, _deduplicate_upserts(dfs, change.key), level
        )
        return replace(manifest, upserts=[*retained, new_folder], key=list(change.key))


def _plan_compaction(folders: list[str]) -> tuple[list[str], list[str], int]:
    """Return folders to retain, folders to compact into the next write, and its compaction level."""
    retained, level, num_required = folders, 0, FOLDERS_PER_MERGE - 1
    while [folder.count(_COMPACTED_SUFFIX) for folder in retained[-num_required:]] == [
        level
    ] * num_required:
        retained, level = retained[:-num_required], level + 1
    return retained, folders[len(retained) :], level


def _deduplicate_upserts(
    upsert_dfs: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    if len(upsert_dfs) == 1:
        return upsert_dfs[0]
    combined_df = union_all(
        df.withColumn("_turn", F.lit(index)) for index, df in enumerate(upsert_dfs)
    )
    return first_per_key(combined_df, key, F.desc("_turn")).drop("_turn")
