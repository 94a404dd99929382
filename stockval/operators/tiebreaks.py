"""Compact tiebreaker keys for ordering same-day purchases within a history.

Totals depend on the order of the purchases, but not on the ids that define it. Even when encoded,
those ids make up two thirds of a shuffled purchase row. Their share grows with the number of tasks,
because fewer lines of a document share a shuffle block and its id no longer compresses well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.rows import with_bloom_filter_flag
from stockval.sources.scratch import materialize

_UNIT_DAY_KEY = ("unit_id", "business_date")

# A document's items are tracked in bitmaps of 64 item ids each. Hash collisions merge bitmaps,
# which can cause false positives but never hides a duplicate.
_BITMAP_KEY_SQL = "xxhash64(purchase_header_id, nvl(item_id, 0) >> 6)"
_HAS_DUPLICATE_SQL = (
    "count(*) > bit_count(bit_or(shiftleft(1L, int(nvl(item_id, 0) & 63))))"
)


def with_daily_document_rank(headers: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based dense rank of each document id within its unit and date."""
    unit_day_window = Window.partitionBy(*_UNIT_DAY_KEY).orderBy("purchase_header_id")
    partitioned_headers = decode_ids(encode_ids(headers).repartition(*_UNIT_DAY_KEY))
    return partitioned_headers.withColumn("place", F.dense_rank().over(unit_day_window))


def nullify_unneeded_line_ids(lines: DataFrame) -> DataFrame:
    """Set the line id to null on most lines whose item appears only once in their document.

    Lines that share a document and an item always keep their ids, which serve as the tiebreaker.
    """
    keyed_lines = lines.withColumn("_bitmap", F.expr(_BITMAP_KEY_SQL))
    bitmaps = keyed_lines.groupBy("_bitmap").agg(
        F.expr(f"{_HAS_DUPLICATE_SQL} AS has_repeat")
    )
    keys_with_duplicates = materialize(bitmaps.filter("has_repeat").select("_bitmap"))
    return (
        with_bloom_filter_flag(
            keyed_lines, keys_with_duplicates, ["_bitmap"], "_may_tie"
        )
        .withColumn("purchase_line_id", F.expr("IF(_may_tie, purchase_line_id, NULL)"))
        .select(*lines.columns)
    )
