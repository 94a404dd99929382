from __future__ import annotations

import pytest

from stockval.sources.layout import BUCKETS_SETTING, Layout
from stockval.sources.warehouse import Append, Replace, Upsert, Warehouse
from tests.compare import get_scanned_partitions, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path / "a folder"))
    seeded_warehouse.commit({"prices": Replace(create_prices_df(spark, 0, 3, "old"))})
    return seeded_warehouse


def create_prices_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def read_labels(warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return [label for _, label in sorted(collect_rows(reopened.read("prices")))]


def test_replace_preserves_existing_reader_snapshots(spark, warehouse):
    snapshot_df = warehouse.read("prices")
    warehouse.commit(
        {"prices": Replace(create_prices_df(spark, 0, 1, "new"))}, {"task": 7}
    )
    assert read_labels(warehouse) == ["new"]
    assert snapshot_df.count() == 3
    assert Warehouse(spark, warehouse.root).progress("task") == 7


def test_upserts_apply_in_order_and_survive_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("stockval.sources.warehouse.FOLDERS_PER_MERGE", 3)
    warehouse.commit({"prices": Upsert(create_prices_df(spark, 1, 4, "first"), ["id"])})
    warehouse.commit(
        {"prices": Upsert(create_prices_df(spark, 2, 3, "second"), ["id"])}
    )
    warehouse.commit({"prices": Append(create_prices_df(spark, 9, 10, "added"))})
    assert read_labels(warehouse) == ["old", "first", "second", "first", "added"]
    assert warehouse.unused_folders() == []

    warehouse.commit({"prices": Upsert(create_prices_df(spark, 3, 4, "third"), ["id"])})
    assert read_labels(warehouse) == ["old", "first", "second", "third", "added"]
    assert len(warehouse.unused_folders()) == 2, "only the upserts are rewritten"


def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("stockval.sources.warehouse.FOLDERS_PER_MERGE", 3)
    for row_id in (3, 4, 5):
        warehouse.commit(
            {"prices": Append(create_prices_df(spark, row_id, row_id + 1, "added"))}
        )
    assert read_labels(warehouse) == ["old"] * 3 + ["added"] * 3
    assert len(warehouse.unused_folders()) == 2


def test_key_lookup_prunes_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockval.sources.warehouse.FOLDERS_PER_MERGE", 2)
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "10")
    warehouse = Warehouse(session, str(tmp_path))
    for batch_id in range(6):
        updates_df = create_prices_df(
            session, 0, 100 * (batch_id % 5), f"turn {batch_id}"
        )
        warehouse.commit({"prices": Upsert(updates_df, ["id"], Layout(["id"]))})
    pruned_df = warehouse.read("prices", near=create_prices_df(session, 7, 8, ""))
    assert (7, "turn 4") in collect_rows(pruned_df)
    assert len(get_scanned_partitions(pruned_df)) == 1
    assert read_labels(warehouse) == ["turn 4"] * 400


def test_interrupted_commit_leaves_tables_unchanged(
    spark, warehouse, stopped_at_commit
):
    append_op = Append(create_prices_df(spark, 5, 6, "new"))
    with stopped_at_commit(warehouse.root, 1, published=False):
        warehouse.commit({"prices": append_op, "other": append_op})
    assert read_labels(warehouse) == ["old"] * 3
    assert "other" not in Warehouse(spark, warehouse.root)


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    concurrent_writer.commit(
        {"prices": Replace(create_prices_df(spark, 0, 1, "rival"))}
    )
    with pytest.raises(FileExistsError):
        warehouse.commit({"prices": Append(create_prices_df(spark, 5, 6, "late"))})
    assert read_labels(warehouse) == ["rival"]


def test_schema_mismatch_and_unknown_table_raise_errors(spark, warehouse):
    with pytest.raises(ValueError, match="prices has the columns"):
        warehouse.commit({"prices": Append(spark.range(1))})
    with pytest.raises(KeyError, match="no table other"):
        warehouse.read("other")
