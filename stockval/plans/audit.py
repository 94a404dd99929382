"""Audit jobs that expose a valuation's intermediate steps: lookups, layers, totals and top-ups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.functions.money import as_quantity, as_value, unit_cost
from stockval.operators import flows, layers, lookups, totals, valuation
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger, open_tables
from stockval.schema import COUNT_KEY, INVENTORY, LAYER_COLUMNS, VALUATION_REQUEST


def running_quantity(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Return each purchase before a stocktake with its position and running quantity, newest first."""
    return layers.compute_running_quantities(open_ledger(spark, data_dir), count_date)


def layer_audit(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Return all cost layers of a stocktake, including unused ones, with their allocated quantity."""
    return layers.build_audit_trail(
        layers.build_stocktake_layers(open_ledger(spark, data_dir), count_date)
    )


def layer_totals(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Return the number, quantity, value and average cost of on-hand layers per stocktake count."""
    stocktake_layers = layers.build_stocktake_layers(
        open_ledger(spark, data_dir), count_date
    )
    return (
        layers.aggregate_layers(stocktake_layers)
        .filter("layer_count > 0")
        .select(
            "unit_id",
            "item_id",
            "base_quantity",
            "layer_count",
            as_quantity("total_quantity").alias("total_quantity"),
            as_value("total_cost").alias("total_cost"),
            as_quantity("covered_quantity").alias("covered_quantity"),
            unit_cost("total_cost", "total_quantity").alias("average_cost"),
        )
    )


def cost_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every stored count to the purchase lines that make up its stock."""
    return totals.compute_on_hand_layers(open_ledger(spark, data_dir))


def top_up_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts with a purchase shortfall, their top-up from the previous count and blended cost."""
    return (
        valuation.value_counts(open_ledger(spark, data_dir))
        .filter("method = 'topped_up'")
        .select(
            *COUNT_KEY,
            as_quantity("base_quantity - total_quantity").alias("shortfall"),
            "previous_date",
            "previous_cost",
            as_quantity("top_up_quantity").alias("top_up_quantity"),
            "fifo",
        )
    )


def last_purchase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest purchase strictly before each request's date."""
    requests = open_tables(spark, data_dir)(VALUATION_REQUEST)
    return lookups.lookup_last_purchases(open_ledger(spark, data_dir), requests)


def previous_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest count strictly before each request's date."""
    read_table = open_tables(spark, data_dir)
    return lookups.lookup_previous_counts(
        read_table(INVENTORY), read_table(VALUATION_REQUEST)
    )


def purchases_since_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the two counts it falls strictly between."""
    return lookups.assign_purchases_to_periods(open_ledger(spark, data_dir))


def items_without_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that have no on-hand layers, with the reason for each.

    These requests fall back to the last purchase price.
    """
    requests = open_tables(spark, data_dir)(VALUATION_REQUEST)
    return valuation.find_requests_without_layers(
        open_ledger(spark, data_dir), requests
    )


def consumption_layer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each count period's consumption to purchase lines in FIFO order."""
    return flows.compute_consumed_layers(open_ledger(spark, data_dir))


def net_return_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net receipts against later returns to produce layers that cannot over-allocate."""
    return flows.compute_net_receipts(open_ledger(spark, data_dir)).select(
        *LAYER_COLUMNS, "net_quantity"
    )
