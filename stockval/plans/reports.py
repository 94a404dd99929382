"""Stock and purchasing report jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.operators import (
    layers,
    period_reports,
    purchase_reports,
    sketches,
    stocktake_reports,
)
from stockval.operators.valuation import value_counts, value_stocktake
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger, open_tables
from stockval.schema import PURCHASE_LINE


def stock_value_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the FIFO stock value with the manually booked value, per unit and count date."""
    return period_reports.value_by_unit(value_counts(open_ledger(spark, data_dir)))


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's month-end stock value, allowing for items counted on different dates."""
    ledger = open_ledger(spark, data_dir)
    return period_reports.value_by_month_end(value_counts(ledger), ledger.inventory)


def period_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive usage and its cost between consecutive counts, since the ledger records no sales."""
    return period_reports.compute_cost_of_goods(
        value_counts(open_ledger(spark, data_dir))
    )


def stock_value_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the change in value between two counts into quantity variance and cost variance."""
    return period_reports.compute_value_variance(
        value_counts(open_ledger(spark, data_dir))
    )


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock on hand per unit and item."""
    return period_reports.compute_turnover(open_ledger(spark, data_dir))


def stock_aging(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Break down each unit's stocktake by the age of the purchases still on hand."""
    cost_layers = layers.build_stocktake_layers(
        open_ledger(spark, data_dir), count_date
    )
    return layers.aggregate_layers_by_age(cost_layers, count_date)


def replacement_cost_writedown(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Compute write-downs for stock carried above its latest purchase price."""
    return stocktake_reports.compute_writedowns(
        value_stocktake(open_ledger(spark, data_dir), count_date)
    )


def dead_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    idle_days: int = 180,
) -> DataFrame:
    """Return stock on hand that has not been purchased for over ``idle_days``, with its value."""
    stocktake = value_stocktake(open_ledger(spark, data_dir), count_date)
    return stocktake_reports.find_idle_stock(stocktake, count_date, idle_days)


def item_cost_across_units(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Aggregate each item's stocktake cost across all units, including its spread."""
    stocktake = value_stocktake(open_ledger(spark, data_dir), count_date)
    return stocktake_reports.aggregate_cost_across_units(stocktake)


def top_stock_items(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    per_unit: int = 10,
) -> DataFrame:
    """Return the top items by stock value in each unit."""
    stocktake = value_stocktake(open_ledger(spark, data_dir), count_date)
    return stocktake_reports.get_top_items(stocktake, per_unit)


def abc_item_classes(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Rank all items by company-wide stock value and classify them as A, B or C."""
    return stocktake_reports.assign_abc_classes(
        value_stocktake(open_ledger(spark, data_dir), count_date)
    )


def stock_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    points: int = 20,
) -> DataFrame:
    """Sample each unit's counts for a physical audit, with probability proportional to value."""
    stocktake = value_stocktake(open_ledger(spark, data_dir), count_date)
    return stocktake_reports.sample_monetary_units(stocktake, points)


def purchase_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchase spend and returns by unit and month, with subtotals and a grand total."""
    return purchase_reports.compute_spend_rollup(open_ledger(spark, data_dir))


def purchase_cost_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price history for as-of lookups of the last purchase cost per unit and item."""
    return purchase_reports.build_cost_intervals(open_ledger(spark, data_dir).purchases)


def trailing_average_cost(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Compute the weighted average purchase cost over the last ``days``, as a FIFO benchmark."""
    receipts = open_ledger(spark, data_dir).receipts_only().purchases
    return purchase_reports.compute_trailing_average_cost(receipts, days)


def purchase_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's month-on-month price index, based on the previous month's purchases."""
    return purchase_reports.compute_price_index(
        open_ledger(spark, data_dir).priced_receipts
    )


def item_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each item's price trend, which shows how fast FIFO costs fall behind current prices."""
    return purchase_reports.fit_cost_trend(open_ledger(spark, data_dir).priced_receipts)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's cost quantiles over all of its purchase lines."""
    return sketches.estimate_cost_quantiles(open_tables(spark, data_dir)(PURCHASE_LINE))


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items purchased by unit and month, with subtotals."""
    return sketches.estimate_distinct_items(open_ledger(spark, data_dir).purchases)


def approx_most_bought_items(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find frequent items that appear on more than ``share`` of all lines, with line counts."""
    return sketches.find_frequent_items(
        open_tables(spark, data_dir)(PURCHASE_LINE), share
    )
