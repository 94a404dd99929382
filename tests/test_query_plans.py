"""Test physical plan properties that results and timings on small datasets cannot reveal."""

from __future__ import annotations

import pytest

from stockval.cli import JOBS
from stockval.operators.ordered import SLICE_ROWS_SETTING
from stockval.plans.inputs import open_tables
from stockval.schema import STORED_TABLES
from stockval.sources import scratch
from stockval.sources.catalog import CatalogTables
from tests.compare import assert_matches_reference

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoop",
    "SinglePartition",
    "Python",
    "Pandas",
)

# Maximum shuffles per job when no table can be broadcast. The line-to-header join takes two.
SHUFFLE_COUNTS = {
    "running_quantity": 3,
    "net_return_layers": 3,
    "cost_layers": 3,
    "consumption_layer_matching": 3,
    "top_up_cost": 3,
    "fifo_method_comparison": 3,
    "period_cost_of_goods": 3,
    "stock_value_by_unit": 4,
    "fifo_cost_detail": 4,
    "periodic_average_cost": 4,
    "fifo_cost_net_of_returns": 4,
    "fifo_cost": 5,
}
SLICED_JOBS = (
    "fifo_cost",
    "top_up_cost",
    "net_return_layers",
    "cost_layers",
    "consumption_layer_matching",
    "fifo_method_comparison",
    "fifo_cost_net_of_returns",
)


@pytest.fixture(scope="module")
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return no_broadcast_session


@pytest.fixture(scope="module")
def plan_of(session, tiny_dir):
    return lambda job: get_physical_plan(JOBS[job](session, tiny_dir))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SHUFFLE_COUNTS)
def test_plan_scans_lines_once_and_stays_within_shuffle_limit(plan_of, job):
    plan = plan_of(job)
    assert plan.count("purchase_line.parquet") == 1
    assert plan.count("Exchange ") <= SHUFFLE_COUNTS[job]
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("job", SLICED_JOBS)
def test_slicing_adds_at_most_one_line_scan(spark, awkward_dir, monkeypatch, job):
    session = spark.newSession()
    plans = []
    write_folder = scratch.write_folder
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(SLICE_ROWS_SETTING, "3")

    def capture_plan_and_write(df, folder):
        plans.append(get_physical_plan(df))
        write_folder(df, folder)

    monkeypatch.setattr(scratch, "write_folder", capture_plan_and_write)
    plans.append(get_physical_plan(JOBS[job](session, awkward_dir)))
    assert "_slice" in plans[-1]
    # The single-unit job slices a materialized copy of its purchases, avoiding a second scan.
    expected_scans = 1 if job == "fifo_cost" else 2
    assert sum(plan.count("purchase_line.parquet") for plan in plans) == expected_scans


def test_unit_and_date_filters_are_pushed_down(plan_of):
    scans = [line for line in plan_of("fifo_cost").splitlines() if "FileScan" in line]
    (header_scan,) = [scan for scan in scans if "purchase_header.parquet" in scan]
    (inventory_scan,) = [scan for scan in scans if "inventory.parquet" in scan]
    assert (
        "EqualTo(unit_id,1)" in header_scan
        and "LessThan(business_date,2023-12-08)" in header_scan
    )
    assert (
        "EqualTo(unit_id,1)" in inventory_scan
        and "LessThanOrEqual(business_date,2023-12-08)" in inventory_scan
    )


def test_header_join_shuffles_only_when_unit_exceeds_broadcast_limit(
    plan_of, monkeypatch
):
    assert "hashpartitioning(purchase_header_id" not in plan_of("fifo_cost")
    monkeypatch.setattr("stockval.operators.rows.MAX_BROADCAST_ROWS", 3)
    assert "hashpartitioning(purchase_header_id" in plan_of("fifo_cost")


def test_bucketed_tables_are_valued_with_a_single_shuffle(session, tiny_dir, tmp_path):
    catalog = CatalogTables(session, "bucketed", str(tmp_path), buckets=2)
    catalog.create()
    for table in STORED_TABLES:
        catalog.insert(table, open_tables(session, tiny_dir)(table))
    assert_matches_reference(
        JOBS["fifo_cost"](session, "catalog:bucketed"), "fifo_cost", tiny_dir
    )
    layers = JOBS["cost_layers"](session, "catalog:bucketed")
    assert get_physical_plan(layers).count("Exchange ") == 1
    assert_matches_reference(layers, "cost_layers", tiny_dir)


def test_top_items_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_stock_items")
