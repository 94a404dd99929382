"""Parquet file layout that enables data skipping for key lookups.

Each key is hashed to one of many *slots*. Rows are sorted by slot, and each partition folder covers
a range of slots. A lookup filters on the slots of its keys, so Spark can prune partitions and use
Parquet statistics to skip row groups and pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.rows import hash_bucket
from stockval.schema import GUID_COLUMNS
from stockval.sources.parquet import write_folder

# Session config for the number of partition folders in a new table. Default: one per core.
BUCKETS_SETTING = "spark.stockval.buckets"

# Each row group is read by one task, so small row groups let a hot key be read in parallel.
ROW_GROUP_BYTES = 4 * 2**20

# Caps the number of values a lookup collects to the driver, regardless of its key count.
SLOTS = 2**18
# Above this many slots, the filter is not selective enough to justify its cost.
MAX_FILTER_SLOTS = SLOTS // 16
# Parquet skips pages per value for IN lists up to this size, but only row groups for longer ones.
# Small slot sets are therefore split into short lists, capped in number to keep compilation fast.
MAX_IN_LIST_SIZE = 10
MAX_IN_LISTS = 64
# Always true. The lambda excludes the filter from whole-stage codegen, so it compiles into small
# methods. If inlined, the IN lists could push the stage's method past the JVM size limit.
_CODEGEN_BARRIER_SQL = "exists(array(slot), own -> own >= 0)"


@dataclass(frozen=True)
class Layout:
    """A layout that clusters rows by lookup ``key`` and sorts by ``order`` within each key.

    A lookup reads at least one page of ``page_rows`` per key; larger pages make full scans faster.
    ``kept_packed`` lists ID columns, other than those in ``key`` and ``order``, to store as binary.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    page_rows: int = 100
    buckets: int | None = None
    kept_packed: Sequence[str] = ()

    COLUMNS = ("slot", "bucket")

    def sized_for(self, spark: SparkSession) -> Layout:
        cores = str(spark.sparkContext.defaultParallelism)
        return replace(
            self, buckets=self.buckets or int(spark.conf.get(BUCKETS_SETTING, cores))
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder. Adaptive query execution splits hot keys across files."""
        slot = hash_bucket(SLOTS, *self.key)
        bucket_sql = f"bigint(slot) * {self.buckets} div {SLOTS}"
        bucketed_df = (
            df.withColumn("slot", slot)
            .withColumn("bucket", F.expr(bucket_sql))
            .drop("slot")
        )
        string_id_columns = [
            name for name in GUID_COLUMNS if name not in self.kept_packed
        ]
        sorted_df = (
            decode_ids(
                encode_ids(bucketed_df).hint("rebalance", "bucket"), string_id_columns
            )
            .withColumn("slot", slot)
            .sortWithinPartitions("bucket", "slot", *self.key, *self.order)
        )
        row_group_bytes = df.sparkSession.conf.get(
            "parquet.block.size", str(ROW_GROUP_BYTES)
        )
        options = {
            "parquet.block.size": row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
        }
        write_folder(sorted_df, folder, "bucket", **options)

    def holding(self, keys_df: DataFrame) -> Column:
        """Build a predicate matching all rows with a key in ``keys_df``, and possibly others."""
        slots = sorted(
            keys_df.select(hash_bucket(SLOTS, *self.key))
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        if not 0 < len(slots) <= MAX_FILTER_SLOTS:
            return F.lit(bool(slots))
        bucket_filter = _in_list_sql(
            "bucket", sorted({slot * self.buckets // SLOTS for slot in slots})
        )
        if len(slots) > MAX_IN_LIST_SIZE * MAX_IN_LISTS:
            return F.expr(f"{bucket_filter} AND {_in_list_sql('slot', slots)}")
        slot_chunks = [
            slots[start : start + MAX_IN_LIST_SIZE]
            for start in range(0, len(slots), MAX_IN_LIST_SIZE)
        ]
        return F.expr(
            f"{bucket_filter} AND ({_binary_search_sql(slot_chunks)}) AND {_CODEGEN_BARRIER_SQL}"
        )


def _in_list_sql(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})"


def _binary_search_sql(slot_chunks: Sequence[Sequence[int]]) -> str:
    """Build a SQL predicate that binary-searches ascending ``slot_chunks`` for a row's slot."""
    if len(slot_chunks) == 1:
        return _in_list_sql("slot", slot_chunks[0])
    lower = slot_chunks[: len(slot_chunks) // 2]
    upper = slot_chunks[len(slot_chunks) // 2 :]
    pivot = upper[0][0]
    return f"slot < {pivot} AND ({_binary_search_sql(lower)}) OR slot >= {pivot} AND ({_binary_search_sql(upper)})"
