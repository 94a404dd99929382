"""Allocate counted stock to FIFO cost layers, newest first.

Under FIFO the oldest goods are consumed first, so the stock on hand is the newest. Working back
from the count, a purchase (a *layer*) is allocated while the newer ones total less than the counted
quantity. The last allocated layer contributes only the remaining quantity.

This direct approach suits a stocktake, where each history has one count. For multiple counts with
overlapping layers, see ``stockval.operators.totals``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, as_value
from stockval.ledger import LedgerSubset, Ledger
from stockval.operators.lookups import get_counts_as_of, build_timeline
from stockval.operators.ordered import LastNonNull, OrderedGroups, RunningSum
from stockval.operators.rows import bloom_filter_by_keys
from stockval.schema import HISTORY_KEY, LAYER_COLUMNS
from stockval.sources.scratch import materialize

# Most stock is newer than this. It only affects how many layers are sorted, never the costs.
TYPICAL_STOCK_AGE = timedelta(days=90)

# Allocated layers included in each pair of quantity and cost totals: all of them, those dated after
# the previous count, or those dated on or after it.
_SCOPE_PREDICATES = {
    "total": "true",
    "since": "previous_date IS NULL OR business_date > previous_date",
    "inclusive": "previous_date IS NULL OR business_date >= previous_date",
}


def _build_scope_aggregates() -> list[Column]:
    aggregates = []
    for scope, predicate in _SCOPE_PREDICATES.items():
        scope_filter = f"FILTER (WHERE {predicate})"
        aggregates.append(
            F.expr(f"sum(taken_quantity) {scope_filter} AS {scope}_quantity")
        )
        aggregates.append(
            F.expr(f"sum(taken_quantity * cost) {scope_filter} AS {scope}_cost")
        )
    return aggregates


def compute_running_quantities(ledger: Ledger, count_date: date) -> DataFrame:
    """Number and cumulatively sum each history's purchases before ``count_date``, newest first."""
    ledger = ledger.at_start_of(count_date)
    layers = ledger.histories.scan(
        ledger.purchases,
        descending=True,
        layer_number=RunningSum("1"),
        running_quantity=RunningSum("quantity"),
    )
    return layers.select(
        *LAYER_COLUMNS,
        "layer_number",
        as_quantity("running_quantity").alias("running_quantity"),
    )


def allocate_layers(histories: OrderedGroups, timeline: DataFrame) -> DataFrame:
    """Allocate each counted quantity to purchases, newest first.

    ``timeline`` holds one count per history and the purchases before it.
    ``taken_quantity`` is null on count rows and on unallocated layers.
    """
    layers = histories.scan(
        timeline,
        descending=True,
        layer_number=RunningSum("int(NOT is_count)"),
        running_quantity=RunningSum("quantity"),
        base_quantity=LastNonNull("base_quantity"),
        previous_date=LastNonNull("previous_date"),
    )
    remaining = "base_quantity - (running_quantity - quantity)"
    allocated_quantity = F.expr(
        f"IF({remaining} > 0, least(quantity, {remaining}), NULL)"
    )
    return layers.withColumn("taken_quantity", allocated_quantity)


def prune_old_purchases(
    purchases: DataFrame, counts: DataFrame, count_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the pre-stocktake ``purchases`` that may affect its costs, and their counts.

    A history's old layers are pruned if its recent ones cover the count even after subtracting all
    old returns. In that case no old layer can be allocated or be the last purchase.
    """
    is_recent = (
        f"business_date >= DATE '{(count_date - TYPICAL_STOCK_AGE).isoformat()}'"
    )
    coverage = purchases.groupBy(*HISTORY_KEY).agg(
        F.expr(f"bool_or({is_recent}) AS has_recent"),
        F.expr(f"sum(IF({is_recent}, quantity, least(quantity, 0))) AS assured"),
    )
    matched_counts = materialize(counts.join(coverage, list(HISTORY_KEY)))
    uncovered = matched_counts.filter(
        "(has_recent AND assured >= base_quantity) IS NOT TRUE"
    )
    old_layers = bloom_filter_by_keys(
        purchases.filter(f"NOT {is_recent}"), uncovered, HISTORY_KEY
    )
    return purchases.filter(is_recent).unionByName(old_layers), matched_counts.select(
        *counts.columns
    )


def build_stocktake_layers(
    ledger: Ledger | LedgerSubset, count_date: date
) -> DataFrame:
    """Allocate layers for every history with a purchase before ``count_date`` or a count by then."""
    ledger = ledger.at_start_of(count_date)
    counts = get_counts_as_of(ledger.inventory, count_date)
    return allocate_layers(ledger.histories, build_timeline(ledger.purchases, counts))


def aggregate_layers(layers: DataFrame) -> DataFrame:
    """Aggregate ``allocate_layers`` output to one row per history for pricing and reporting."""
    count_columns = (
        "base_quantity",
        "previous_date",
        "previous_quantity",
        "previous_cost",
    )
    allocated_filter = "FILTER (WHERE taken_quantity IS NOT NULL)"
    priced_filter = "FILTER (WHERE quantity > 0 AND cost > 0)"
    return layers.groupBy(*HISTORY_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in count_columns),
        *_build_scope_aggregates(),
        F.expr("count(taken_quantity) AS layer_count"),
        F.expr(
            f"max(least(running_quantity, base_quantity)) {allocated_filter} AS covered_quantity"
        ),
        F.expr("max(cost) FILTER (WHERE layer_number = 1) AS last_cost"),
        F.expr(f"min_by(cost, layer_number) {priced_filter} AS replacement_cost"),
        F.expr("max(business_date) FILTER (WHERE quantity > 0) AS last_purchase_date"),
    )


def build_audit_trail(layers: DataFrame) -> DataFrame:
    """Return all layers of the counted histories from ``allocate_layers``, allocated or not."""
    return layers.filter("NOT is_count AND base_quantity IS NOT NULL").select(
        *LAYER_COLUMNS,
        "base_quantity",
        as_quantity("running_quantity").alias("running_quantity"),
        as_quantity("least(running_quantity, base_quantity)").alias("capped_quantity"),
        F.expr("taken_quantity IS NOT NULL AS kept"),
        as_quantity("coalesce(taken_quantity, 0)").alias("taken_quantity"),
    )


def aggregate_layers_by_age(layers: DataFrame, count_date: date) -> DataFrame:
    """Aggregate the allocated layers from ``allocate_layers`` by unit and age band in days."""
    age_band = """CASE WHEN age <= 30 THEN '1-30' WHEN age <= 90 THEN '31-90'
        WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '366+' END"""
    return (
        layers.filter("taken_quantity IS NOT NULL")
        .withColumn("age", F.datediff(F.lit(count_date), "business_date"))
        .groupBy(*HISTORY_KEY, F.expr(f"{age_band} AS age_band"))
        .agg(
            F.expr("count(*) AS layers"), F.expr("sum(taken_quantity * cost) AS value")
        )
        .groupBy("unit_id", "age_band")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("sum(layers) AS layer_count"),
            as_value("sum(value)").alias("layer_value"),
        )
    )
