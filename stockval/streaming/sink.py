"""Exactly-once delivery from a stream into a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockval.sources.scratch import temporary_stages
from stockval.sources.warehouse import Change, Warehouse
from stockval.streaming.static import StaticLedger, StaticTable
from stockval.streaming.tables import Generation


@dataclass
class StreamJob:
    """A streaming job that commits the result of ``changes`` for each micro-batch of ``rows``.

    The batch ID is committed atomically with the changes, so replays after a restart are
    idempotent: a micro-batch is either applied for the first time or skipped.

    The job and its checkpoint are tied to one warehouse generation. After a reset, a newly created
    job starts from the first file, and a job created before the reset can no longer commit.

    ``prepare`` does work that ``changes`` would otherwise recompute: its result is cached and
    replaces the micro-batch. ``lookups`` are the static tables that the two callbacks read.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    changes: Callable[[DataFrame], Mapping[str, Change]]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    lookups: Sequence[StaticTable | StaticLedger] = ()
    generation: Generation = field(init=False)

    def __post_init__(self) -> None:
        self.generation = Generation(self.warehouse)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like "1 minute", or else ``availableNow``."""
        self.generation.check()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(self._apply_once)
            .option("checkpointLocation", self.warehouse.stream_folder(self.name))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        try:
            self.start().awaitTermination()
            if self.warehouse.progress(self.name) is None:
                # No data has arrived yet. Commit an empty batch so the tables exist for readers.
                empty_batch = self.warehouse.spark.createDataFrame([], self.rows.schema)
                self._apply(empty_batch, number=-1)
        finally:
            self.release()

    def release(self) -> None:
        """Delete the temporary lookup copies. Call this after stopping a long-running query."""
        for lookup in self.lookups:
            lookup.release()

    def _apply_once(self, batch: DataFrame, number: int) -> None:
        self.generation.check()
        last_committed = self.warehouse.progress(self.name)
        if last_committed is None or number > last_committed:
            self._apply(batch, number)
        elif number < last_committed:
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than its tables"
            )

    def _apply(self, batch: DataFrame, number: int) -> None:
        with temporary_stages(), ExitStack() as cleanup:
            if self.prepare:
                batch = self.prepare(batch).persist()
                cleanup.callback(batch.unpersist)
                # Materialize the cache so Spark has the batch's size statistics when planning.
                batch.count()
            self.warehouse.commit(self.changes(batch), progress={self.name: number})


def drop_superseded_rows(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    *,
    latest_wins: bool,
) -> DataFrame:
    """Keep rows whose key is new to ``table`` or that supersede its row by arrival order."""
    if table not in warehouse:
        return df
    arrival_order = F.struct("received_at", "feed_id")
    existing = warehouse.read(table, near=df).join(df, list(key), "left_semi")
    joined = df.join(
        existing.select(*key, arrival_order.alias("rival")), list(key), "left"
    )
    supersedes = (
        arrival_order > F.col("rival")
        if latest_wins
        else arrival_order < F.col("rival")
    )
    return joined.filter(F.isnull("rival") | supersedes).select(*df.columns)
