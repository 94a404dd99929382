"""Identify the counts affected by new rows so that restatement can run incrementally.

A count's cost depends on the earlier purchases in its history, its own quantity, and the previous
count's quantity and booked cost. A new row therefore never affects a count dated before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.operators.rows import prefilter_for_join
from stockval.schema import HISTORY_KEY, INVENTORY

# A purchase with a null date sorts before all counts.
_NEXT_DAY_SQL = "coalesce(date_add(business_date, 1), DATE '0001-01-01')"


def get_earliest_affected_dates(
    new_purchases: DataFrame, new_counts: DataFrame | None = None
) -> DataFrame:
    """Return the earliest date (``since``) on which new purchases or counts may affect each history."""
    affected_dates = new_purchases.selectExpr(*HISTORY_KEY, f"{_NEXT_DAY_SQL} AS since")
    if new_counts is not None:
        affected_dates = affected_dates.union(
            new_counts.select(*HISTORY_KEY, "business_date")
        )
    return affected_dates.groupBy(*HISTORY_KEY).agg(F.min("since").alias("since"))


def find_counts_to_restate(
    inventory: DataFrame, earliest_dates: DataFrame
) -> DataFrame:
    """Return counts on or after ``earliest_dates``, flagged ``due``, plus the preceding count.

    ``earliest_dates`` comes from ``get_earliest_affected_dates``. The preceding count is included
    only to top up the next one; its own cost cannot be computed from the returned counts.
    """
    next_date = F.lead("business_date").over(
        Window.partitionBy(*HISTORY_KEY).orderBy("business_date")
    )
    return (
        prefilter_for_join(inventory, earliest_dates, HISTORY_KEY)
        .join(earliest_dates, list(HISTORY_KEY))
        .withColumn("next_date", next_date)
        .filter("next_date IS NULL OR next_date >= since")
        .selectExpr(*INVENTORY.columns, "business_date >= since AS due")
    )
