"""Compute a count's FIFO cost from the totals of its allocated layers.

================  =====================================  ========================================
``method``        applies when                           ``fifo``
================  =====================================  ========================================
last_purchase     no count or no allocated layer         the latest purchase's cost
covered           allocated layers equal the count       their weighted average cost
topped_up         they total less than the count         the same, filled from the previous count
over_allocated    they exceed it (only with a return)    null
================  =====================================  ========================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import money_value, unit_cost

_METHOD_SQL = """CASE
    WHEN total_quantity IS NULL THEN 'last_purchase'
    WHEN total_quantity = base_quantity THEN 'covered'
    WHEN total_quantity < base_quantity THEN 'topped_up'
    ELSE 'over_allocated' END"""

# Fill the shortfall from the previous count, capped at that count's quantity.
_TOP_UP_QUANTITY_SQL = """CASE WHEN total_quantity < base_quantity AND previous_quantity IS NOT NULL
    THEN least(previous_quantity, base_quantity - total_quantity) END"""

_NULL_REASON_SQL = """CASE
    WHEN method = 'last_purchase' AND last_cost IS NULL THEN 'never_purchased'
    WHEN method = 'over_allocated' THEN 'over_allocated'
    WHEN method = 'topped_up' AND top_up_quantity IS NULL THEN 'no_earlier_count'
    WHEN total_quantity + coalesce(top_up_quantity, 0) = 0 THEN 'zero_divisor' END"""

_RAISE_ON_BAD_DATA_SQL = """CASE WHEN null_reason IN ('over_allocated', 'zero_divisor')
    THEN raise_error(format_string('cannot value item %s in unit %s: %s',
                                   item_id, unit_id, null_reason))
    ELSE fifo END"""


def blended_cost(
    total_cost: Column,
    total_quantity: Column,
    top_up_quantity: Column,
    previous_cost: Column,
) -> Column:
    """Return the weighted average cost of allocated layers and a top-up at ``previous_cost``."""
    return unit_cost(
        total_cost + top_up_quantity * previous_cost, total_quantity + top_up_quantity
    )


def compute_fifo_cost(totals: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``method``, ``top_up_quantity``, ``null_reason``, ``fifo`` and ``stock_value``.

    Over-allocation and a zero divisor indicate bad data. They yield a null cost so that a large run
    can finish; with ``strict``, evaluating such a row's cost fails the job and identifies the item.
    """
    average_cost = blended_cost(
        F.expr("total_cost"),
        F.expr("total_quantity"),
        F.expr("coalesce(top_up_quantity, 0)"),
        F.expr("coalesce(previous_cost, 0)"),
    )
    fifo_sql = (
        "IF(method = 'last_purchase', last_cost, IF(null_reason IS NULL, fifo, NULL))"
    )
    priced_totals = (
        totals.withColumns(
            {
                "method": F.expr(_METHOD_SQL),
                "top_up_quantity": F.expr(_TOP_UP_QUANTITY_SQL),
            }
        )
        .withColumns({"null_reason": F.expr(_NULL_REASON_SQL), "fifo": average_cost})
        .withColumn("fifo", F.expr(fifo_sql))
    )
    if strict:
        priced_totals = priced_totals.withColumn("fifo", F.expr(_RAISE_ON_BAD_DATA_SQL))
    return priced_totals.withColumn("stock_value", money_value("base_quantity", "fifo"))


def compute_fifo_cost_since_count(
    totals: DataFrame, *, include_count_day: bool = False, strict: bool = False
) -> DataFrame:
    """Apply ``compute_fifo_cost`` using only the layers purchased since the previous count.

    This method leaves fewer counts unvalued: a positive count without layers uses the previous
    count's cost, and a shortfall without a previous count is valued from the layers alone.
    """
    scope = "inclusive" if include_count_day else "since"
    period_totals = totals.withColumns(
        {
            "total_quantity": F.expr(
                f"IF(base_quantity > 0, coalesce({scope}_quantity, 0), NULL)"
            ),
            "total_cost": F.expr(f"coalesce({scope}_cost, 0)"),
            "previous_quantity": F.expr("coalesce(previous_quantity, 0)"),
        }
    )
    return compute_fifo_cost(period_totals, strict=strict)
