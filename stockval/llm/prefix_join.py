"""Exact similarity join of shingle sets, partitioned by their rarest shingles.

Shingles that occur in exactly the same sets always match together, so they are merged into one
weighted *phrase*. A shared passage becomes a single token, and shingles unique to a set are only
counted.

A set is added to the *bucket* of every phrase in its prefix, rarest first. Its ``reach`` there is
an upper bound on its overlap with any set that shares no earlier phrase. Buckets with the same
*centre*, the member most likely to match, form a neighbourhood. Each neighbourhood is split into
blocks of bounded size, and a *tile* (a pair of blocks) is filtered under the other orderings and
verified in one task (``prefix_filter``). Tasks emit only verified links.

Two optimisations avoid quadratic cost on a heavily skewed bucket:

- If its sets are near-duplicates, comparing each block with the centre connects them. Sets in the
  same component need no further comparison.
- If they only share a template, it is split by the next phrase that two members have in common.

All tiles of a bucket are compared only when neither applies.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.llm.prefix_filter import HASH_BITS, LINK_SCHEMA, find_tile_links
from stockval.operators.components import connected_components, with_component_id
from stockval.operators.rows import (
    prepare_skewed_lookup,
    broadcast_if_small,
    semi_join,
    union_all,
)
from stockval.sources.scratch import leaves_only_result, materialize

ORDERS = 3
# A block holds about BLOCK_SETS sets, or fewer if they exceed PHRASES_PER_SET phrases each.
BLOCK_SETS = 1024
PHRASES_PER_SET = 1024

# An entry has matched its bucket's phrases up to ``last``, and can be pruned when ``reach`` is
# below ``needed``.
_ENTRY_COLUMNS = (
    "bucket",
    "set_id",
    "doc_id",
    "size",
    "bulk",
    "last",
    "matched",
    "reach",
    "needed",
)
# Sentinel phrase that groups the sets with no further phrase in common.
_END_SENTINEL = f"named_struct('phrase', {2**63 - 1}L, 'weight', 0L, 'rest', 0L)"


class PrefixJoin:
    """Self-join of distinct ``sets`` (``doc_id``, ``shingles``) at a Jaccard ``threshold``."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        orders: int = ORDERS,
        block_sets: int = BLOCK_SETS,
    ) -> None:
        if orders < 1 or block_sets < 1:
            raise ValueError("orders and block_sets must be at least 1")
        self._threshold = threshold
        self._orders = orders
        self._block_sets = block_sets
        self._sets = _build_phrase_sets(sets, threshold)
        self._no_links = (
            sets.sparkSession.range(0).selectExpr("id AS node", "id AS root").limit(0)
        )
        initial_state = {"bucket": 0, "last": -1, "matched": 0}
        roots = self._sets.withColumns(
            {n: F.lit(v).cast("long") for n, v in initial_state.items()}
        )
        self._entries = _extend_prefixes(
            roots.withColumn("needed", _ceil_fraction(threshold, "size"))
        )

    @leaves_only_result
    def connecting_links(
        self, initial_components: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``connected_components`` of all links, merged with ``initial_components``."""
        components = (
            self._no_links if initial_components is None else initial_components
        )
        entries, links = self._entries, self._no_links
        # Links from the first round are used to pick better centres for the second.
        for thorough in (False, False, True):
            entries = self._undecided(entries, components, links)
            if entries.isEmpty():
                break
            if thorough:
                entries = self._undecided(self._divided(entries), components, links)
            members = self._members(entries)
            links = materialize(
                self._links(members, thorough, connecting=True).select("a", "b")
            )
            components = connected_components(components.union(links))
            pending_members = members.filter("outer_blocks > 1")
            if pending_members.isEmpty():
                break
            entries = semi_join(entries, pending_members, ["centre"])
        return components

    def all_links(self) -> DataFrame:
        """Return every link as ``a < b`` with its ``similarity``. May contain duplicates."""
        entries = self._undecided(self._entries, self._no_links, self._no_links)
        entries = self._undecided(
            self._divided(entries), self._no_links, self._no_links
        )
        return self._links(self._members(entries), thorough=True, connecting=False)

    @leaves_only_result
    def _undecided(
        self, entries: DataFrame, components: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Return the entries that could link two components, with their bucket's ``centre``."""
        degrees = links.select(F.explode(F.array(*links.columns)).alias("doc_id"))
        degrees = degrees.groupBy("doc_id").agg(F.count("*").alias("degree"))
        entries = materialize(
            with_component_id(
                entries.select(*_ENTRY_COLUMNS), components, "doc_id", "component"
            )
            .join(degrees, "doc_id", "left")
            .fillna({"degree": 0})
        )
        bucket_stats = entries.groupBy("bucket").agg(
            F.expr(
                "min(struct(-degree, size - reach, -size, set_id, component)) AS best"
            ),
            F.expr("min(size - reach) AS least_skipped"),
            F.expr("min(size) AS least_size"),
        )
        min_overlap = F.greatest(
            _ceil_fraction(self._threshold, "size + least_skipped"),
            _ceil_fraction(
                self._threshold / (1 + self._threshold), "size + least_size"
            ),
        )
        candidates = (
            entries.join(prepare_skewed_lookup(bucket_stats), "bucket")
            .withColumn("needed", min_overlap)
            .filter("reach >= needed")
            .withColumn("inside", F.expr("component = best.component"))
            .selectExpr(*_ENTRY_COLUMNS, "component", "inside", "best.set_id AS centre")
        )
        bucket_flags = candidates.groupBy("bucket").agg(
            F.expr("min(component) != max(component) AS mixed")
        )
        return semi_join(candidates, bucket_flags.filter("mixed"), ["bucket"])

    def _divided(self, entries: DataFrame) -> DataFrame:
        """Split large buckets by further phrases while each split at least halves the pair count."""
        finished = []
        while True:
            large_buckets = _estimate_workload(entries, "bucket").filter(
                f"2 * pairs > {self._block_sets} * entries AND pairs > extensions"
            )
            if (large_buckets := materialize(large_buckets)).isEmpty():
                return union_all([*finished, entries])
            parents = semi_join(entries, large_buckets, ["bucket"])
            parents = parents.join(self._sets.select("set_id", "phrases"), "set_id")
            children = materialize(_extend_prefixes(parents, "component"))
            split_cost = _estimate_workload(children, "parent", "bucket").groupBy(
                F.col("parent").alias("bucket")
            )
            split_cost = split_cost.agg(F.expr("sum(pairs + entries) AS work"))
            # A bucket whose sets have no phrases left cannot be split and is kept as is.
            split_buckets = materialize(
                large_buckets.join(split_cost, "bucket").filter("2 * work <= pairs")
            )
            finished.append(entries.join(split_buckets, "bucket", "left_anti"))
            entries = semi_join(
                children, split_buckets.selectExpr("bucket AS parent"), ["parent"]
            )

    @leaves_only_result
    def _members(self, entries: DataFrame) -> DataFrame:
        """Return one row per set and neighbourhood, with its assigned ``block``.

        Blocks of sets outside the centre's component are numbered first.
        """
        members = materialize(
            entries.groupBy("centre", "set_id", "bulk", "component", "inside").agg(
                F.collect_list(F.struct("bucket", "reach")).alias("entries")
            )
        )
        block_count_sql = "greatest(1, ceil(sum(IF({}, bulk, 0)) / {}))"
        block_counts = members.groupBy("centre").agg(
            F.expr(block_count_sql.format("NOT inside", self._block_sets)).alias(
                "outer_blocks"
            ),
            F.expr(block_count_sql.format("inside", self._block_sets)).alias(
                "inner_blocks"
            ),
        )
        block_hash_sql = (
            "pmod(xxhash64(centre, set_id), IF(inside, inner_blocks, outer_blocks))"
        )
        block = F.expr(
            f"IF(inside, outer_blocks, 0) + IF(set_id = centre, 0, {block_hash_sql})"
        )
        return members.join(prepare_skewed_lookup(block_counts), "centre").withColumn(
            "block", block
        )

    def _links(self, members: DataFrame, thorough: bool, connecting: bool) -> DataFrame:
        """Compare each outer block with itself and with all later blocks.

        Unless ``thorough`` is set, a neighbourhood with several outer blocks compares each of them
        only with itself and the centre.
        """
        threshold, orders = self._threshold, self._orders

        def compare_tile(tile: pa.Table) -> pa.Table:
            return find_tile_links(tile, threshold, orders, connecting)

        exhaustive_sql = f"({thorough} OR outer_blocks = 1)"
        partners_sql = f"""CASE WHEN inside THEN sequence(0, outer_blocks - 1)
            WHEN {exhaustive_sql} THEN array_remove(sequence(0, outer_blocks + inner_blocks - 1), block)
            ELSE array(outer_blocks) END"""
        return (
            members.filter(f"{exhaustive_sql} OR NOT inside OR set_id = centre")
            .join(self._sets.drop("bulk"), "set_id")
            .withColumn("partner", F.explode(F.expr(partners_sql)))
            .selectExpr(
                "centre",
                "least(block, partner) AS asking_block",
                "greatest(block, partner) AS other_block",
                "block < partner AS asks",
                "block > partner OR partner = outer_blocks AS answers",
                "doc_id",
                "component",
                "size",
                "phrases.phrase AS phrases",
                "phrases.weight AS weights",
                "entries.bucket AS buckets",
                "entries.reach AS reaches",
            )
            .groupBy("centre", "asking_block", "other_block")
            .applyInArrow(compare_tile, LINK_SCHEMA)
        )


@leaves_only_result
def _build_phrase_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Convert sets to ``phrases``, rarest first, dropping sets with too few shared shingles.

    A phrase id holds its log frequency in the high bits and a hash of the sets containing it in the
    low bits. ``weight`` is its shingle count, and ``rest`` is the suffix sum of the set's weights.
    """
    size = F.size("shingles").cast("long")
    sets = materialize(
        sets.withColumns({"set_id": F.monotonically_increasing_id(), "size": size})
    )
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequency_bits = F.shiftleft(F.floor(F.log2("holders")), HASH_BITS)
    phrase_id = frequency_bits + F.shiftrightunsigned(
        F.xxhash64("holder_hash"), 64 - HASH_BITS
    )
    phrases = materialize(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("set_id")).alias("holder_hash"),
        )
        .filter("holders > 1")
        .groupBy(phrase_id.alias("phrase"))
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("phrase"))
    return (
        shingles.join(broadcast_if_small(phrases), "shingle")
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("phrase", "weight", "rest"))).alias(
                "phrases"
            )
        )
        .join(sets.select("set_id", "doc_id", "size"), "set_id")
        .filter(F.expr("phrases[0].rest") >= _ceil_fraction(threshold, "size"))
        .withColumn("bulk", F.ceil(F.size("phrases") / PHRASES_PER_SET))
    )


def _extend_prefixes(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each entry into child entries that match one more of its set's ``phrases``."""
    predicate_sql = "later -> later.phrase > last AND matched + later.rest >= needed"
    extensions_sql = (
        f"inline(filter(array_append(phrases, {_END_SENTINEL}), {predicate_sql}))"
    )
    child_columns = {
        "parent": F.col("bucket"),
        "bucket": F.xxhash64("bucket", "phrase"),
        "last": F.col("phrase"),
        "reach": F.expr("matched + rest"),
        "matched": F.expr("matched + weight"),
    }
    return (
        entries.selectExpr("*", extensions_sql)
        .withColumns(child_columns)
        .select(*_ENTRY_COLUMNS, "parent", *extra_columns)
    )


def _estimate_workload(entries: DataFrame, *bucket_keys: str) -> DataFrame:
    """Count each bucket's ``entries`` and cross-component ``pairs``, and bound its extensions."""
    return (
        entries.groupBy(*bucket_keys, "component")
        .agg(
            F.expr("double(count(*)) AS own"),
            F.expr("sum(reach - needed + 1) AS extensions"),
        )
        .groupBy(*bucket_keys)
        .agg(
            F.expr("sum(own) AS entries"),
            F.expr("(sum(own) * sum(own) - sum(own * own)) / 2 AS pairs"),
            F.expr("sum(extensions) AS extensions"),
        )
    )


def _ceil_fraction(fraction: Fraction, expr: str) -> Column:
    """Multiply the SQL expression ``expr`` by ``fraction`` and round up."""
    scaled = f"({expr}) * {fraction.numerator} + {fraction.denominator - 1}"
    return F.expr(f"({scaled}) div {fraction.denominator}")
