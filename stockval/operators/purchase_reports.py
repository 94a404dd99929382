"""Spend and price reports.

Each report first aggregates purchases by day, month or document. Partial aggregation runs map-side,
and later windows are bounded by the number of days or months, so hot keys need no skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, as_value, unit_cost
from stockval.ledger import Ledger
from stockval.schema import HISTORY_KEY

MONTH_START = "trunc(business_date, 'month') AS month_start"
DAYS_PER_MONTH = 30


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate ``line_count``, ``quantity`` and ``value`` by history and day."""
    return purchases.groupBy(*HISTORY_KEY, "business_date").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(quantity * cost) AS value"),
    )


def rollup_by_unit_and_month(
    monthly_totals: DataFrame, *aggregates: Column
) -> DataFrame:
    """Roll up metrics per unit and month to the ``unit``, ``month`` and ``total`` levels."""
    level_sql = (
        "elt(int(grouping_id()) + 1, 'unit_month', 'unit', 'month', 'total') AS level"
    )
    cube_df = monthly_totals.cube("unit_id", "month_start").agg(
        *aggregates, F.expr(level_sql)
    )
    return cube_df.select("level", *cube_df.columns[:-1])


def compute_spend_rollup(ledger: Ledger) -> DataFrame:
    """Aggregate documents, lines, gross and returned value by unit and month, with subtotals."""
    document_totals = ledger.lines.groupBy("purchase_header_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(greatest(quantity, 0) * cost) AS gross_value"),
        F.expr("sum(least(quantity, 0) * cost) AS returned_value"),
    )
    sums = [
        F.expr("sum(line_count) AS line_count"),
        as_value("sum(gross_value)").alias("gross_value"),
        as_value("sum(returned_value)").alias("returned_value"),
    ]
    monthly_totals = (
        ledger.with_headers(document_totals)
        .groupBy("unit_id", F.expr(MONTH_START))
        .agg(F.expr("count(*) AS document_count"), *sums)
    )
    return rollup_by_unit_and_month(
        monthly_totals, F.expr("sum(document_count) AS document_count"), *sums
    )


def build_cost_intervals(purchases: DataFrame) -> DataFrame:
    """Build contiguous date intervals of last purchase cost per history, the latest open-ended."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy("business_date")
    return (
        purchases.groupBy(*HISTORY_KEY, "business_date")
        .agg(
            F.expr("max_by(cost, struct(purchase_header_id, purchase_line_id)) AS cost")
        )
        .withColumn("previous_cost", F.lag("cost").over(window))
        .filter("cost IS DISTINCT FROM previous_cost")
        .select(
            "unit_id",
            "item_id",
            F.expr("date_add(business_date, 1) AS valid_from"),
            F.lead("business_date").over(window).alias("valid_to"),
            "cost",
        )
    )


def compute_trailing_average_cost(receipts: DataFrame, days: int) -> DataFrame:
    """Compute total quantity and weighted average cost over the last ``days``, per receipt date."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy("day")
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_window = window.rangeBetween(Window.unboundedPreceding, -days)

    def trailing_sum(column: str) -> Column:
        # Spark recomputes a sliding frame for every row but updates an expanding one incrementally.
        return F.sum(column).over(running_window) - F.zeroifnull(
            F.sum(column).over(expired_window)
        )

    return (
        aggregate_daily_purchases(receipts)
        .withColumn("day", F.unix_date("business_date"))
        .withColumns(
            {"quantity": trailing_sum("quantity"), "value": trailing_sum("value")}
        )
        .select(
            "unit_id",
            "item_id",
            "business_date",
            as_quantity("quantity").alias("total_quantity"),
            unit_cost("value", "quantity").alias("average_cost"),
        )
    )


def compute_price_index(priced_receipts: DataFrame) -> DataFrame:
    """Compute a Laspeyres index per unit and month: last month's basket at this month's prices."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy("month_start")
    repriced_value = "double(basket.quantity) * (double(value) / double(quantity))"
    return (
        priced_receipts.groupBy(*HISTORY_KEY, F.expr(MONTH_START))
        .agg(
            F.expr("sum(quantity) AS quantity"), F.expr("sum(quantity * cost) AS value")
        )
        .withColumn(
            "basket", F.expr("lag(struct(month_start, quantity, value))").over(window)
        )
        .filter("add_months(basket.month_start, 1) = month_start")
        .groupBy("unit_id", "month_start")
        .agg(
            F.expr("count(*) AS matched_items"),
            F.expr(f"sum({repriced_value}) / double(sum(basket.value)) AS price_index"),
        )
    )


def fit_cost_trend(priced_receipts: DataFrame) -> DataFrame:
    """Regress log cost on date per item (OLS); return the monthly factor and latest fitted cost."""
    slope = "regr_slope(log_cost, day)"
    return (
        priced_receipts.selectExpr(
            "item_id", "ln(cost) AS log_cost", "double(unix_date(business_date)) AS day"
        )
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"exp({DAYS_PER_MONTH} * {slope}) AS monthly_factor"),
            F.expr(
                f"exp(avg(log_cost) + {slope} * (max(day) - avg(day))) AS fitted_cost"
            ),
            F.expr("min(day) < max(day) AS has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )
