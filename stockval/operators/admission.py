"""Validate incoming batches before they are written to the ledger.

The verdicts match those of a database that commits the batches serially in ``batch_id`` order, one
transaction per batch, but are computed for all batches at once. Most depend only on the batch and
the ledger. Only batches that share a primary key depend on one another.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.operators.components import connected_components, with_component_id
from stockval.operators.feeds import find_key_conflicts, key_text
from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.rows import prepare_skewed_lookup, union_all
from stockval.schema import COUNT_FEED, HEADER_FEED, LINE_FEED, Feed, Table
from stockval.sources.scratch import materialize

# Feeds of the same kind share batches: a purchase batch contains a header and its lines.
BATCH_KINDS: Mapping[Feed, str] = {
    HEADER_FEED: "purchase",
    LINE_FEED: "purchase",
    COUNT_FEED: "count",
}
BATCH_KEY = ["kind", "batch_id"]
_KEY_COLUMNS = ["table_name", "key_text"]


def with_batch_kind(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumn("kind", F.lit(BATCH_KINDS[feed]))


def filter_to_batches(
    feeds: Mapping[Feed, DataFrame], batches: DataFrame
) -> dict[Feed, DataFrame]:
    """Inner join each feed to ``batches``, keeping the matching rows and adding the batch columns."""
    return {
        feed: with_batch_kind(df, feed).join(batches, BATCH_KEY)
        for feed, df in feeds.items()
    }


def assign_delivery_numbers(
    raw: Mapping[Feed, DataFrame], cutoffs: Sequence[date]
) -> DataFrame:
    """Return each batch's ``delivery``: 1 plus the number of cutoffs (UTC) its latest row missed."""
    rows = union_all(
        with_batch_kind(feed_rows, feed) for feed, feed_rows in raw.items()
    )
    missed_cutoffs = (
        f"int(max(received_at) >= TIMESTAMP '{cutoff} 00:00:00Z')" for cutoff in cutoffs
    )
    return rows.groupBy(*BATCH_KEY).agg(
        F.expr(" + ".join(["min(1)", *missed_cutoffs])).alias("delivery")
    )


def summarize_batches(conformed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each batch's ``row_count``, ``fingerprint`` and whether all rows are ``well_formed``."""
    rows = union_all(
        with_batch_kind(feed_rows, feed).selectExpr(
            *BATCH_KEY,
            "well_formed",
            f"xxhash64('{feed.name}', feed_id, received_at) AS delivery",
        )
        for feed, feed_rows in conformed.items()
    )
    return rows.groupBy(*BATCH_KEY).agg(
        F.expr("count(*) AS row_count"),
        F.expr("bit_xor(delivery) AS fingerprint"),
        F.expr("bool_and(well_formed) AS well_formed"),
    )


def validate_batches(
    conformed: Mapping[Feed, DataFrame],
    stored: Mapping[Table, DataFrame],
    previous_verdicts: DataFrame | None = None,
) -> DataFrame:
    """Return each batch's ``row_count``, ``fingerprint`` and the first ``verdict`` that applies:

    ``malformed``, ``repeated_key`` (within the batch), ``stored_key``, its rejection reason in
    ``previous_verdicts``, ``earlier_batch`` (key conflict with an earlier accepted batch) or
    ``accepted``. The feeds are read several times, so materialize them first.
    """
    claims = materialize(
        union_all(
            _find_conflicting_batch_keys(df, feed, stored[feed.target])
            for feed, df in conformed.items()
        )
    )
    conflicts = claims.groupBy(*BATCH_KEY).agg(
        F.expr("max(copies) > 1 AS repeats_a_key"),
        F.expr("max(stored_rows) > 0 AS has_stored_key"),
    )
    batches = summarize_batches(conformed).join(conflicts, BATCH_KEY, "left")
    rejection_reason = """CASE WHEN NOT well_formed THEN 'malformed'
        WHEN repeats_a_key THEN 'repeated_key' WHEN has_stored_key THEN 'stored_key' END"""
    if previous_verdicts is not None:
        prior_rejections = previous_verdicts.filter("verdict != 'accepted'").groupBy(
            *BATCH_KEY
        )
        batches = batches.join(
            prior_rejections.agg(F.expr("min(verdict) AS refusal")), BATCH_KEY, "left"
        )
        rejection_reason = f"coalesce({rejection_reason}, refusal)"
    batches = materialize(
        batches.selectExpr(
            *BATCH_KEY, "row_count", "fingerprint", f"{rejection_reason} AS verdict"
        )
    )
    valid_claims = claims.join(
        batches.filter("verdict IS NULL"), BATCH_KEY, "left_semi"
    )
    rejected = beaten_batches(
        valid_claims.select(*BATCH_KEY, *_KEY_COLUMNS)
    ).selectExpr("*", "true AS beaten")
    verdict = F.expr("coalesce(verdict, IF(beaten, 'earlier_batch', 'accepted'))")
    return (
        batches.join(rejected, BATCH_KEY, "left")
        .withColumn("verdict", verdict)
        .drop("beaten")
    )


def _find_conflicting_batch_keys(
    conformed: DataFrame, feed: Feed, stored: DataFrame
) -> DataFrame:
    """Return one row per batch and key, for keys that occur more than once across table and feed."""
    table = feed.target
    incoming = encode_ids(conformed)
    conflicts = prepare_skewed_lookup(
        find_key_conflicts(incoming, encode_ids(stored), table)
    )
    return (
        decode_ids(with_batch_kind(incoming, feed).join(conflicts, list(table.key)))
        .groupBy(
            *BATCH_KEY,
            F.lit(table.name).alias("table_name"),
            key_text(table),
            "stored_rows",
        )
        .agg(F.expr("count(*) AS copies"))
    )


def beaten_batches(claims: DataFrame) -> DataFrame:
    """Return the batches rejected for sharing a key with an earlier accepted batch.

    ``claims`` holds distinct (batch, key) pairs. A batch that is the earliest for all its keys is
    always accepted, and the batches that conflict with it are rejected. This resolves any number
    of resends of one key. A rejected batch does not reserve its keys, so the remaining batches may
    still form chains in which each depends on the previous one.
    """
    accepted = prepare_skewed_lookup(_get_earliest_batches_for_all_keys(claims))
    accepted_keys = claims.join(accepted, BATCH_KEY, "left_semi").select(*_KEY_COLUMNS)
    matching_claims = claims.join(accepted_keys, _KEY_COLUMNS, "left_semi")
    resolved = (
        union_all(
            [
                matching_claims.select(*BATCH_KEY),
                accepted.selectExpr("*", "true AS wins"),
            ]
        )
        .groupBy(*BATCH_KEY)
        .agg(F.expr("count(wins) = 0 AS lost"))
    )
    claim_status = materialize(
        claims.join(prepare_skewed_lookup(resolved), BATCH_KEY, "left")
    )
    rejected = claim_status.filter("lost").select(*BATCH_KEY).distinct()
    return rejected.unionByName(beaten_in_chains(claim_status.filter("lost IS NULL")))


def beaten_in_chains(claims: DataFrame) -> DataFrame:
    """Like ``beaten_batches``, but scan each connected component of conflicting batches in order.

    Components are processed in parallel. Each scan streams its rows and keeps a key in memory only
    until the last batch that contains it.
    """
    key_stats = claims.groupBy(*_KEY_COLUMNS).agg(
        F.expr("max(batch_id) AS last"), F.expr("count(*) AS claims")
    )
    conflicting_keys = key_stats.filter("claims > 1")
    if conflicting_keys.isEmpty():
        return claims.select(*BATCH_KEY).limit(0)

    def iter_rejected_batches(rows: Iterator[dict]) -> Iterator[dict]:
        accepted_keys: set[str] = set()
        for batch, batch_rows in groupby(
            rows, lambda row: {name: row[name] for name in BATCH_KEY}
        ):
            is_last_by_key = {row["key"]: row["is_last"] for row in batch_rows}
            if accepted_keys.isdisjoint(is_last_by_key):
                accepted_keys.update(is_last_by_key)
            else:
                yield batch
            accepted_keys.difference_update(filter(is_last_by_key.get, is_last_by_key))

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rejected = iter_rejected_batches(
            row for record_batch in record_batches for row in record_batch.to_pylist()
        )
        while chunk := list(islice(rejected, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    conflicts = claims.join(prepare_skewed_lookup(conflicting_keys), _KEY_COLUMNS)
    components = connected_components(conflicts.select("batch_id", "last"))
    return (
        with_component_id(conflicts, components, "batch_id", "chain")
        .repartition("chain")
        .sortWithinPartitions("chain", *BATCH_KEY)
        .select(
            *BATCH_KEY,
            F.concat_ws(":", *_KEY_COLUMNS).alias("key"),
            F.expr("batch_id = last AS is_last"),
        )
        .mapInArrow(scan_partition, "kind string, batch_id bigint")
    )


def _get_earliest_batches_for_all_keys(claims: DataFrame) -> DataFrame:
    """Return the batches that have the lowest ``batch_id`` for every key they contain."""
    earliest = claims.groupBy(*_KEY_COLUMNS).agg(F.expr("min(batch_id) AS earliest"))
    return (
        claims.join(prepare_skewed_lookup(earliest), _KEY_COLUMNS)
        .groupBy(*BATCH_KEY)
        .agg(F.expr("bool_and(batch_id = earliest) AS wins"))
        .filter("wins")
        .select(*BATCH_KEY)
    )
