"""Key conflicts between batches are resolved as if the batches were committed sequentially."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from stockval.operators import admission

pytestmark = pytest.mark.side_by_side


def assert_matches_sequential_admission(
    spark, keys_by_batch, find_rejected=admission.beaten_batches
):
    """Compare against sequential admission and return the rejected batches' partition ids."""
    accepted_keys, expected = set(), set()
    for batch_id, keys in sorted(keys_by_batch.items()):
        if accepted_keys & keys:
            expected.add(batch_id)
        else:
            accepted_keys |= keys
    key_rows = [
        {
            "kind": "count",
            "batch_id": batch_id,
            "table_name": "inventory",
            "key_text": str(key),
        }
        for batch_id, keys in keys_by_batch.items()
        for key in keys
    ]
    rejected = find_rejected(spark.createDataFrame(pa.Table.from_pylist(key_rows)))
    rejected = rejected.selectExpr("batch_id", "spark_partition_id() AS task").collect()
    assert sorted(row.batch_id for row in rejected) == sorted(expected)
    return {row.task for row in rejected}


def test_rejected_batch_does_not_block_later_batches(spark):
    assert_matches_sequential_admission(
        spark, {1: {"a"}, 2: {"a", "b"}, 3: {"b", "c"}, 4: {"c"}}
    )


def test_resolves_hot_key_shared_by_thousands_of_batches(spark):
    assert_matches_sequential_admission(
        spark, {batch_id: {"hot", batch_id} for batch_id in range(5000)}
    )


def test_resolves_long_conflict_chain(spark):
    assert_matches_sequential_admission(
        spark, {2**60 + i: {i, i + 1} for i in range(3000)}
    )


def test_resolves_overlapping_conflict_chains(spark):
    rng = Random(3)
    keys_by_batch = {i: {i, i + 1, i + rng.randrange(6)} for i in range(-100, 150)}
    assert_matches_sequential_admission(spark, keys_by_batch)


def test_resolves_independent_chains_in_parallel(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_by_batch = {
        batch_id: {batch_id, batch_id + 40} for batch_id in range(40 * 200)
    }
    assert (
        len(
            assert_matches_sequential_admission(
                session, keys_by_batch, admission.beaten_in_chains
            )
        )
        > 4
    )
