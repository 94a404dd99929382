"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.operators.purchase_reports import MONTH_START, rollup_by_unit_and_month

# The rank error of an estimated quantile is at most 1/1000 of the item's line count.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_cost_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate each item's 5th, 50th and 95th cost percentiles, without interpolation."""
    quantiles_sql = (
        f"approx_percentile(cost, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    )
    return (
        lines.groupBy("item_id")
        .agg(F.expr("count(*) AS line_count"), F.expr(f"{quantiles_sql} AS band"))
        .selectExpr(
            "item_id",
            "line_count",
            "band[0] AS p05",
            "band[1] AS p50",
            "band[2] AS p95",
        )
    )


def estimate_distinct_items(purchases: DataFrame) -> DataFrame:
    """Estimate distinct items per unit and month. Subtotals merge the sketches to avoid a rescan."""
    monthly_sketches = purchases.groupBy("unit_id", F.expr(MONTH_START)).agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"hll_sketch_agg(item_id, {REGISTER_BITS}) AS items"),
    )
    return rollup_by_unit_and_month(
        monthly_sketches,
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(items)) AS item_estimate"),
    )


def find_frequent_items(lines: DataFrame, min_support: float) -> DataFrame:
    """Find items whose share of lines exceeds ``min_support``, without shuffling every item's count.

    A frequent-items sketch with ``2 / min_support`` counters has no false negatives. A second pass
    over the item column counts the candidates and drops false positives.
    """
    frequent_items = lines.stat.freqItems(["item_id"], support=min_support / 2)
    candidates = frequent_items.selectExpr("explode(item_id_freqItems) AS item_id")
    total_line_count = lines.selectExpr("count(*)").scalar()
    return (
        lines.join(F.broadcast(candidates), "item_id", "left_semi")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS line_estimate"))
        .filter(F.col("line_estimate") > total_line_count * min_support)
    )
