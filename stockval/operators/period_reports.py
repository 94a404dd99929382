"""Inventory reports by period. ``valued_counts`` is the output of ``valuation.value_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, as_value, money_value
from stockval.ledger import Ledger
from stockval.operators.lookups import with_previous_values
from stockval.operators.purchase_reports import aggregate_daily_purchases
from stockval.schema import COUNT_KEY, HISTORY_KEY


def value_by_unit(valued_counts: DataFrame) -> DataFrame:
    """Aggregate FIFO stock value and manually booked value by unit and count date."""
    return valued_counts.groupBy("unit_id", "count_date").agg(
        F.expr("count(*) AS item_count"),
        F.expr("count_if(fifo IS NULL) AS unvalued_count"),
        F.expr("coalesce(sum(stock_value), 0) AS stock_value"),
        as_value("sum(base_quantity * booked_cost)").alias("booked_value"),
    )


def value_by_month_end(valued_counts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each unit's month-end stock value using the latest count of each item.

    Each count is converted to a delta from its history's previous count. Running sums of the monthly
    deltas then give the balances, which avoids forward-filling items into months without a count.
    """
    monthly_deltas = (
        with_previous_values(valued_counts, previous_value="stock_value")
        .groupBy("unit_id", F.expr("trunc(count_date, 'month') AS month"))
        .agg(
            F.expr("count_if(previous_date IS NULL) AS items"),
            F.expr("count(stock_value) - count(previous_value) AS valued_items"),
            F.expr(
                "sum(coalesce(stock_value, 0) - coalesce(previous_value, 0)) AS value"
            ),
        )
    )
    window = Window.partitionBy("unit_id").orderBy("month")
    last_month = inventory.selectExpr("trunc(max(business_date), 'month')").scalar()
    balances = monthly_deltas.withColumns(
        {
            **{
                name: F.sum(name).over(window)
                for name in ("items", "valued_items", "value")
            },
            "until": F.coalesce(
                F.add_months(F.lead("month").over(window), -1), last_month
            ),
        }
    )
    return balances.withColumn(
        "month", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
    ).selectExpr(
        "unit_id",
        "last_day(month) AS month_end",
        "items AS item_count",
        "items - valued_items AS unvalued_count",
        "value AS stock_value",
    )


def compute_cost_of_goods(valued_counts: DataFrame) -> DataFrame:
    """Compute usage and its cost between counts: opening stock + purchases - closing stock."""
    periods = with_previous_values(
        valued_counts,
        opening_value="stock_value",
        earlier_quantity="bought_quantity",
        earlier_value="bought_value",
    )
    used_quantity = (
        "previous_quantity + (bought_quantity - earlier_quantity) - base_quantity"
    )
    cost = "opening_value + (bought_value - earlier_value) - stock_value"
    return periods.filter("previous_date IS NOT NULL").select(
        *COUNT_KEY,
        F.expr("previous_date AS opening_date"),
        as_quantity(used_quantity).alias("used_quantity"),
        as_value(cost).alias("cost_of_goods"),
    )


def compute_value_variance(valued_counts: DataFrame) -> DataFrame:
    """Split the stock value change between consecutive counts into quantity and cost effects."""
    quantity_effect = money_value("base_quantity - previous_quantity", "previous_fifo")
    cost_effect = money_value("base_quantity", "fifo - previous_fifo")
    return (
        with_previous_values(valued_counts, previous_fifo="fifo")
        .filter("fifo IS NOT NULL AND previous_fifo IS NOT NULL")
        .select(
            *COUNT_KEY,
            "previous_date",
            quantity_effect.alias("quantity_effect"),
            cost_effect.alias("cost_effect"),
        )
    )


def compute_turnover(ledger: Ledger) -> DataFrame:
    """Compute days on hand from mean stock and usage for each history with at least two counts."""
    spans = (
        ledger.inventory.groupBy(*HISTORY_KEY)
        .agg(
            F.expr("min(business_date) AS first_date"),
            F.expr("max(business_date) AS last_date"),
            F.expr(
                "min_by(quantity, business_date) - max_by(quantity, business_date) AS decline"
            ),
            F.expr("double(sum(quantity)) / count(*) AS mean_quantity"),
        )
        .filter("first_date < last_date")
    )
    span_filter = (
        "FILTER (WHERE business_date >= first_date AND business_date < last_date)"
    )
    used_quantity = as_quantity(f"decline + coalesce(sum(quantity) {span_filter}, 0)")
    span_days = "datediff(last_date, first_date)"
    return (
        spans.join(
            aggregate_daily_purchases(ledger.purchases), list(HISTORY_KEY), "left"
        )
        .groupBy(*spans.columns)
        .agg(used_quantity.alias("used_quantity"))
        .selectExpr(
            "unit_id",
            "item_id",
            f"{span_days} AS span_days",
            "used_quantity",
            "mean_quantity",
            f"IF(used_quantity > 0, mean_quantity * {span_days} / double(used_quantity), NULL)"
            " AS days_on_hand",
        )
    )
