"""As-of lookups: the previous count, the last purchase, and the period that a purchase falls in.

To avoid joining each history to all of its dates, both sides are unioned into one timeline and
values are forward-filled in a single ordered pass.

Throughout the library a *count* has the columns ``count_date`` and ``base_quantity``, which avoids
collisions with a purchase's ``business_date`` and ``quantity`` on such a timeline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.ledger import Ledger
from stockval.operators.ordered import LastNonNull, OrderedGroups
from stockval.operators.rows import union_all
from stockval.schema import COUNT_KEY, HISTORY_KEY


def inventory_to_counts(inventory: DataFrame) -> DataFrame:
    """Rename inventory columns to match the count schema."""
    return inventory.withColumnsRenamed(
        {
            "business_date": "count_date",
            "quantity": "base_quantity",
            "cost": "booked_cost",
        }
    )


def build_timeline(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Union dated ``events`` and ``counts``, adding an ``is_count`` flag.

    A count has null purchase IDs, so it sorts before purchases on the same day.
    """
    return union_all(
        [
            events.selectExpr("*", "false AS is_count"),
            counts.selectExpr("*", "true AS is_count", "count_date AS business_date"),
        ]
    )


def with_previous_values(counts: DataFrame, **columns: str) -> DataFrame:
    """Add lagged values from each history's previous count, given as ``alias="source_column"``.

    A history has at most one count per day, so the window size is bounded by the number of days.
    """
    window = Window.partitionBy(*HISTORY_KEY).orderBy("count_date")
    return counts.withColumns(
        {alias: F.lag(name).over(window) for alias, name in columns.items()}
    )


def with_previous_count(counts: DataFrame) -> DataFrame:
    """Add the date, quantity and cost of the previous count; ``counts`` must be unfiltered."""
    return with_previous_values(
        counts,
        previous_date="count_date",
        previous_quantity="base_quantity",
        previous_cost="booked_cost",
    )


def get_counts_as_of(inventory: DataFrame, count_date: date) -> DataFrame:
    """Return any count on ``count_date`` and the previous one, per history counted by then."""
    earlier_date = "nullif(business_date, count_date)"
    return (
        inventory.withColumn("count_date", F.lit(count_date))
        .filter("business_date <= count_date")
        .groupBy(*HISTORY_KEY, "count_date")
        .agg(
            F.expr(
                "max(quantity) FILTER (WHERE business_date = count_date) AS base_quantity"
            ),
            F.expr(f"max({earlier_date}) AS previous_date"),
            F.expr(f"max_by(quantity, {earlier_date}) AS previous_quantity"),
            F.expr(f"max_by(cost, {earlier_date}) AS previous_cost"),
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct non-null request keys. Results are joined back, so duplicates are cheap."""
    return requests.select(*COUNT_KEY).dropna().distinct()


def with_stored_counts(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the previous count and the same-day ``stored_quantity`` to distinct ``requests``."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy(
        "business_date", F.desc("is_count")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored_counts = inventory.selectExpr("*", "business_date AS stored_date")
    return (
        build_timeline(stored_counts, requests)
        .withColumns(
            {
                "previous_date": F.last("stored_date", ignorenulls=True).over(
                    running_window
                ),
                "previous_quantity": F.last("quantity", ignorenulls=True).over(
                    running_window
                ),
                "previous_cost": F.last("cost", ignorenulls=True).over(running_window),
                "next_date": F.lead("stored_date").over(window),
                "next_quantity": F.lead("quantity").over(window),
            }
        )
        .filter("is_count")
        .selectExpr(
            *requests.columns,
            "previous_date",
            "previous_quantity",
            "previous_cost",
            "IF(next_date = count_date, next_quantity, NULL) AS stored_quantity",
        )
    )


def lookup_previous_counts(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with the latest count strictly before its date."""
    previous_counts = with_stored_counts(deduplicate_requests(requests), inventory)
    return requests.join(previous_counts, list(COUNT_KEY), "left").selectExpr(
        *COUNT_KEY,
        "previous_date AS business_date",
        "previous_quantity AS quantity",
        "previous_cost AS cost",
    )


def lookup_last_purchases(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Add the line ID, date and cost of the latest purchase strictly before each request's date."""
    ledger = ledger.narrowed_to(requests)
    filled_timeline = ledger.histories.scan(
        build_timeline(ledger.purchases, deduplicate_requests(requests)),
        latest=LastNonNull(
            "IF(is_count, NULL, struct(purchase_line_id, business_date, cost))"
        ),
    )
    last_purchases = filled_timeline.filter("is_count").select(*COUNT_KEY, "latest.*")
    return requests.join(last_purchases, list(COUNT_KEY), "left")


def assign_purchases_to_periods(ledger: Ledger) -> DataFrame:
    """Return purchases strictly between two counts, or before the first, with the count dates."""
    counts = with_previous_count(inventory_to_counts(ledger.inventory))
    filled_timeline = ledger.histories.scan(
        build_timeline(ledger.purchases, counts),
        descending=True,
        period=LastNonNull("IF(is_count, struct(previous_date, count_date), NULL)"),
    )
    return (
        filled_timeline.filter("NOT is_count AND period IS NOT NULL")
        .filter("period.previous_date IS NULL OR period.previous_date < business_date")
        .select(
            "purchase_line_id",
            "unit_id",
            "item_id",
            "period.*",
            "business_date",
            "quantity",
            "cost",
        )
    )


def get_latest_item_prices(ledger: Ledger) -> DataFrame:
    """Return the latest prior priced receipt across all units for each item and count date."""
    receipt_struct = (
        "struct(purchase_header_id, purchase_line_id, unit_id, business_date, cost)"
    )
    daily_receipts = ledger.priced_receipts.groupBy("item_id", "business_date").agg(
        F.expr(f"max({receipt_struct}) AS receipt")
    )
    count_dates = (
        inventory_to_counts(ledger.inventory).select("item_id", "count_date").distinct()
    )
    # Both sides have at most one row per item and day, so no item needs slicing.
    item_groups = OrderedGroups(("item_id",), ("business_date", "receipt"))
    return (
        item_groups.scan(
            build_timeline(daily_receipts, count_dates), latest=LastNonNull("receipt")
        )
        .filter("is_count")
        .selectExpr(
            "item_id",
            "count_date",
            "latest.unit_id AS source_unit_id",
            "latest.business_date AS source_date",
            "latest.cost AS proposed_cost",
        )
    )
