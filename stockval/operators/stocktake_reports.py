"""Reports on one stocktake. ``stocktake`` is the result of ``valuation.value_stocktake``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, exact_value, money_value, unit_cost
from stockval.operators.ordered import GroupSum, OrderedGroups, RunningSum, rank_overall
from stockval.sources.scratch import materialize

# An item qualifies for a class if higher-ranked items total less than this percentage of stock value.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_writedowns(stocktake: DataFrame) -> DataFrame:
    """Compute write-downs for stock whose FIFO cost exceeds its latest purchase price."""
    return stocktake.filter("base_quantity > 0 AND fifo > replacement_cost").select(
        "unit_id",
        "item_id",
        F.expr("base_quantity AS quantity"),
        "fifo",
        "replacement_cost",
        money_value("base_quantity", "fifo - replacement_cost").alias("writedown"),
    )


def find_idle_stock(
    stocktake: DataFrame, count_date: date, idle_days: int
) -> DataFrame:
    """Find stock on hand with no receipts, or whose last receipt is more than ``idle_days`` old."""
    last_receipt_date = F.col("last_purchase_date")
    return (
        stocktake.filter("base_quantity > 0")
        .filter(
            last_receipt_date.isNull()
            | (last_receipt_date < count_date - timedelta(days=idle_days))
        )
        .selectExpr(
            "unit_id",
            "item_id",
            "base_quantity AS quantity",
            "last_purchase_date",
            "stock_value",
        )
    )


def aggregate_cost_across_units(stocktake: DataFrame) -> DataFrame:
    """Compute each item's min, max and quantity-weighted mean cost across the units that stock it."""
    total_value = F.sum(exact_value("base_quantity", "fifo"))
    return (
        stocktake.filter("base_quantity > 0 AND fifo IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS unit_count"),
            as_quantity("sum(base_quantity)").alias("total_quantity"),
            F.expr("min(fifo) AS low_fifo"),
            F.expr("max(fifo) AS high_fifo"),
            unit_cost(total_value, "sum(base_quantity)").alias("mean_fifo"),
        )
    )


def get_top_items(stocktake: DataFrame, top_n: int) -> DataFrame:
    """Return each unit's ``top_n`` items by value. Spark applies the limit before the shuffle."""
    value_window = Window.partitionBy("unit_id").orderBy(
        F.desc("stock_value"), "item_id"
    )
    return (
        stocktake.filter("stock_value > 0")
        .withColumn("value_rank", F.row_number().over(value_window))
        .filter(F.col("value_rank") <= top_n)
        .selectExpr(
            "unit_id",
            "value_rank",
            "item_id",
            "base_quantity AS quantity",
            "fifo",
            "stock_value",
        )
    )


def assign_abc_classes(stocktake: DataFrame) -> DataFrame:
    """Rank items by company-wide stock value and assign class A, B or C by cumulative share."""
    item_values = materialize(
        stocktake.groupBy("item_id")
        .agg(F.expr("sum(stock_value) AS stock_value"))
        .filter("stock_value > 0")
    )
    ranked = rank_overall(
        item_values,
        "stock_value",
        ["item_id"],
        value_rank=RunningSum("1"),
        value_so_far=RunningSum("stock_value"),
        total=GroupSum("stock_value"),
    )
    preceding_value_sql = "100 * (value_so_far - stock_value)"
    abc_class_sql = f"""CASE WHEN {preceding_value_sql} < {CLASS_A_PERCENT} * total THEN 'A'
        WHEN {preceding_value_sql} < {CLASS_B_PERCENT} * total THEN 'B' ELSE 'C' END"""
    return ranked.selectExpr(
        "item_id", "stock_value", "value_rank", f"{abc_class_sql} AS abc_class"
    )


def sample_monetary_units(stocktake: DataFrame, sample_size: int) -> DataFrame:
    """Select items by monetary-unit sampling, using ``sample_size`` evenly spaced points over each
    unit's cumulative stock value."""
    stock = materialize(
        stocktake.filter("stock_value > 0").select("unit_id", "item_id", "stock_value")
    )
    unit_groups = OrderedGroups(("unit_id",), ("item_id",)).cut_for(stock)
    running_totals = unit_groups.scan(
        stock, reached=RunningSum("stock_value"), total=GroupSum("stock_value")
    )

    def build_point_count_sql(cumulative_value: str) -> str:
        return f"(({cumulative_value}) * {2 * sample_size} + total) div (2 * total)"

    hits_sql = f"int({build_point_count_sql('reached')} - {build_point_count_sql('reached - stock_value')})"
    return running_totals.selectExpr(*stock.columns, f"{hits_sql} AS hits").filter(
        "hits > 0"
    )
