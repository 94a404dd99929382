"""Stock valuation jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.operators import carry, lookups, valuation
from stockval.plans.inputs import (
    DEFAULT_UNIT,
    STOCKTAKE_DATE,
    open_for_valuation,
    open_ledger,
    open_tables,
    open_warehouse,
    publish,
)
from stockval.schema import COST_WORKLIST, COUNT_KEY, VALUATION_REQUEST


def fifo_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    unit_id: int = DEFAULT_UNIT,
    count_date: date = STOCKTAKE_DATE,
    worklist: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the FIFO unit cost of every worklist item for one unit and count date.

    Counted stock is allocated to the most recent purchases, and the previous count covers any
    shortfall. Without a count, the cost falls back to the last purchase price. ``worklist``
    defaults to the stored worklist. If ``strict`` is set, data that cannot be valued fails the job
    instead of producing null. If ``store_purchases`` has been run on the warehouse, only this
    unit's data is read.
    """
    if worklist is None:
        worklist = open_tables(spark, data_dir)(COST_WORKLIST)
    ledger = open_for_valuation(spark, data_dir)
    return valuation.value_worklist(
        ledger, worklist, unit_id, count_date, strict=strict
    )


def fifo_cost_since_count(
    spark: SparkSession,
    data_dir: str,
    *,
    unit_id: int = DEFAULT_UNIT,
    count_date: date = STOCKTAKE_DATE,
    worklist: DataFrame | None = None,
    include_count_day: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Compute worklist FIFO costs using only the purchases since each item's previous count.

    That count represents all older stock, which avoids double counting. ``include_count_day`` also
    includes purchases made on that count's date, which otherwise belong to neither period.
    """
    if worklist is None:
        worklist = open_tables(spark, data_dir)(COST_WORKLIST)
    ledger = open_for_valuation(spark, data_dir)
    return valuation.value_worklist_since_count(
        ledger,
        worklist,
        unit_id,
        count_date,
        include_count_day=include_count_day,
        strict=strict,
    )


def fifo_cost_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Process valuation requests for any units, dates and items, and overwrite ``request_cost``."""
    requests = open_tables(spark, data_dir)(VALUATION_REQUEST)
    request_costs = valuation.value_requests(
        open_for_valuation(spark, data_dir), requests, strict=strict
    )
    return publish(open_warehouse(spark, warehouse), "request_cost", request_costs)


def count_valuation(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Value all historical counts, recording the method used, and overwrite ``count_valuation``."""
    valued_counts = valuation.value_counts(
        open_for_valuation(spark, data_dir)
    ).selectExpr(
        *COUNT_KEY, "base_quantity AS quantity", "method", "fifo", "stock_value"
    )
    return publish(open_warehouse(spark, warehouse), "count_valuation", valued_counts)


def listed_count_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every stored count of the items on the worklist."""
    worklist = open_tables(spark, data_dir)(COST_WORKLIST)
    return valuation.value_listed_counts(open_for_valuation(spark, data_dir), worklist)


def fifo_cost_detail(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Value a stocktake in all units, with each item's method and the reason for any null cost."""
    return valuation.value_stocktake(
        open_for_valuation(spark, data_dir), count_date
    ).select("unit_id", "item_id", "base_quantity", "method", "fifo", "null_reason")


def fifo_cost_net_of_returns(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Value a stocktake with returns netted against receipts, which prevents over-allocation."""
    return valuation.value_stocktake_net(
        open_ledger(spark, data_dir), count_date
    ).selectExpr(
        "unit_id",
        "item_id",
        "base_quantity AS quantity",
        "method",
        "fifo",
        "stock_value",
    )


def fifo_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count's full-history FIFO cost with the cost from its own period only."""
    return valuation.compare_valuation_methods(open_ledger(spark, data_dir))


def fifo_cost_rollforward(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Close all periods in sequence, so that top-ups use computed costs instead of placeholders.

    Overwrites ``settled_count`` with the counts and their rolled-forward costs.
    """
    valued_counts = carry.roll_forward_count_costs(open_ledger(spark, data_dir))
    return publish(
        open_warehouse(spark, warehouse), "settled_count", valued_counts
    ).drop("quantity")


def periodic_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted average cost carried forward between counts, as a cross-check on FIFO."""
    return carry.compute_periodic_average_cost(open_ledger(spark, data_dir))


def fill_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the item's latest price across all units for each count with no FIFO cost."""
    ledger = open_ledger(spark, data_dir)
    return (
        valuation.value_counts(ledger)
        .filter("null_reason IS NOT NULL")
        .join(lookups.get_latest_item_prices(ledger), ["item_id", "count_date"], "left")
        .select(*COUNT_KEY, "source_unit_id", "source_date", "proposed_cost")
    )
