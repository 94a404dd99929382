from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from stockval.schema import COST_WORKLIST, INVENTORY, PURCHASE_HEADER
from stockval.sources.catalog import CatalogTables
from stockval.sources.delimited import read_delimited, write_delimited
from stockval.sources.scratch import new_scratch_path
from tests.compare import collect_rows
from tests.tables import frame, guid

pytestmark = pytest.mark.side_by_side


def test_csv_export_uses_external_column_names_and_uppercase_guids(spark, tmp_path):
    headers_df = frame(spark, PURCHASE_HEADER, [(guid(1), 5, date(2023, 1, 2))])
    write_delimited(headers_df, str(tmp_path), PURCHASE_HEADER)
    (csv_path,) = (tmp_path / "purchase_header").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "PurchaseHeaderID,UnitID,BusinessDate",
        f"{guid(1).upper()},5,2023-01-02",
    ]


# Synthetic file contents, deliberately malformed for the test.
@pytest.mark.parametrize("content", ["ItemID\nseven\n", "UnitID\n7\n"])
def test_malformed_csv_fails_import(spark, tmp_path, content):
    (tmp_path / "cost_worklist").mkdir()
    (tmp_path / "cost_worklist" / "items.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), COST_WORKLIST).collect()


def test_dropped_catalog_table_is_recreated_empty(spark, tmp_path):
    catalog = CatalogTables(spark, "dropped_and_created", str(tmp_path / "it's here"))
    catalog.create()
    catalog.insert_values(COST_WORKLIST, [("7",)])
    catalog.empty()
    catalog.insert_values(COST_WORKLIST, [("8",)])
    assert collect_rows(spark.sql("FROM dropped_and_created.cost_worklist")) == [(8,)]
    catalog.drop()
    catalog.create()
    assert catalog.read(COST_WORKLIST).isEmpty()
    assert catalog.read(INVENTORY).schema == INVENTORY.schema


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "stage").startswith(
        "hdfs:///shared/stockval/stage-"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert new_scratch_path(make_fake_session("local[2]", {}), "stage")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "stage")
