"""Shared DataFrame helpers for joins, filtering, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.session import fits_broadcast

MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed bucket in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Spark limits groups before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def prepare_skewed_lookup(lookup: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to a potentially skewed DataFrame.

    Spark would otherwise run the join in the same stage as the final aggregation, where it can
    neither measure the lookup's size nor split a skewed partition. The extra shuffle lets adaptive
    query execution do both.
    """
    return lookup.hint("rebalance")


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``lookup``. Either side may be skewed."""
    distinct_keys = prepare_skewed_lookup(lookup.select(*keys).distinct())
    return df.join(distinct_keys, list(keys), "left_semi").select(*df.columns)


def prefilter_by_values(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Prefilter ``df`` by the values of ``column`` in ``lookup``, without a shuffle.

    If the values are small enough to broadcast, rows are filtered as they are read. Otherwise
    ``df`` is returned unchanged.
    """
    values = lookup.select(column)
    return df.join(values, column, "left_semi") if fits_broadcast(values) else df


def prefilter_for_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key exists in ``lookup``, without shuffling ``df``.

    Use this before a join with too many keys to broadcast. The keys are added to a fixed-size Bloom
    filter, each setting three bits in one 64-bit word. The false positive rate is about 0.2% for
    one million keys and 20% for ten million.
    """
    return (
        df
        if fits_broadcast(lookup.select(*keys))
        else bloom_filter_by_keys(df, lookup, keys)
    )


def bloom_filter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` with a Bloom filter built from the keys in ``lookup``.

    Unlike ``prefilter_for_join``, this also filters on small key sets, for use when no join
    follows. Rows with the same key are either all kept or all dropped.
    """
    return _join_bloom_filter(df, lookup, keys, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into Bloom filter matches and rows whose key is definitely not in ``lookup``."""
    return bloom_filter_by_keys(df, lookup, keys), _join_bloom_filter(
        df, lookup, keys, "left_anti"
    )


def with_bloom_filter_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for rows that pass the Bloom filter."""
    joined = _join_bloom_filter(df, lookup, keys, "left")
    return joined.select(*df.columns, F.isnotnull("_word").alias(flag_column))


def _join_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index = hash_bucket(MAX_BROADCAST_ROWS, *keys)
    hash_sql = f"hash({', '.join(keys)})"
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, ({hash_sql} >> {shift}) & 63)" for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a filtered, fixed-width DataFrame if its row count is small enough.

    Spark estimates a filtered table at its unfiltered size, and would learn the actual size only
    after shuffling the other side of the join.
    """
    if fits_broadcast(df) or df.count() > MAX_BROADCAST_ROWS:
        return df
    return F.broadcast(df)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates).select(*target.columns)
