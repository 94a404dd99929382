"""Purchase line lifecycle: FIFO consumption, netting of returns and archival."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, as_value
from stockval.ledger import LedgerSubset, Ledger
from stockval.operators.bands import band_index_sql, range_join_by_band
from stockval.operators.lookups import inventory_to_counts
from stockval.operators.ordered import (
    PrecedingMax,
    GroupMin,
    GroupSum,
    OrderedGroups,
    RunningSum,
)
from stockval.operators.rows import union_all
from stockval.operators.totals import build_cumulative_timeline
from stockval.schema import HISTORY_KEY, PURCHASE_LINE


def compute_consumed_layers(ledger: Ledger) -> DataFrame:
    """Return the quantity and value consumed from each receipt per count period, in FIFO order.

    Anything received but no longer on hand at a count is treated as consumed. Consumption is never
    reversed: a later count that finds more stock only pauses it.
    """
    ledger = ledger.receipts_only()
    return ledger.histories.apart(
        _compute_consumed_layers,
        ledger.purchases,
        inventory_to_counts(ledger.inventory),
    )


def _compute_consumed_layers(
    histories: OrderedGroups, receipts: DataFrame, counts: DataFrame
) -> DataFrame:
    timeline = build_cumulative_timeline(histories, receipts, counts)
    timeline = timeline.selectExpr(
        "*", "IF(is_count, least(level, bought_quantity), NULL) AS used_to"
    )
    timeline = histories.scan(timeline, used_from=PrecedingMax("used_to"))
    timeline = timeline.withColumn("used_from", F.expr("greatest(used_from, 0)"))
    candidate_pairs = range_join_by_band(
        histories,
        timeline.filter("NOT is_count OR used_from < used_to"),
        start="IF(is_count, used_from, bought_before)",
        end="IF(is_count, used_to, bought_quantity)",
        mark="struct(count_date, used_from, used_to)",
    )
    overlap_start = "greatest(bought_before, mark.used_from)"
    overlap = f"least(bought_quantity, mark.used_to) - {overlap_start}"
    # Deduplicate pairs that share several bands by keeping the band where the overlap starts.
    return candidate_pairs.filter(
        f"{overlap} > 0 AND band = {band_index_sql(overlap_start)}"
    ).select(
        "mark.count_date",
        "purchase_line_id",
        "unit_id",
        "item_id",
        as_quantity(overlap).alias("used_quantity"),
        as_value(f"({overlap}) * cost").alias("used_value"),
    )


def compute_net_receipts(ledger: Ledger) -> DataFrame:
    """Return every receipt with its ``net_quantity`` after subsequent returns."""
    return ledger.histories.apart(with_net_quantity, ledger.purchases).filter(
        "quantity > 0"
    )


def with_net_quantity(histories: OrderedGroups, rows: DataFrame) -> DataFrame:
    """Add ``net_quantity``: a receipt's quantity net of later returns, or 0 for all other rows.

    Returns offset the latest receipts first. A receipt is therefore reduced by the largest deficit
    in the running sum of later purchases, which equals the drop of their newest-first running
    total from its preceding maximum.
    """
    rows = histories.scan(rows, descending=True, newer=RunningSum("quantity"))
    rows = histories.scan(rows, descending=True, peak=PrecedingMax("newer"))
    unmatched_returns = "greatest(peak, 0) - (newer - quantity)"
    net_quantity = (
        f"CAST(greatest(quantity - ({unmatched_returns}), 0) AS decimal(12,2))"
    )
    return rows.withColumn("net_quantity", F.expr(net_quantity))


def assign_line_tiers(
    ledger: Ledger, cutoff: date, columns: Sequence[str] = tuple(PURCHASE_LINE.columns)
) -> DataFrame:
    """Assign each line a ``tier``: ``archive`` if no valuation on or after ``cutoff`` needs it.

    A valuation needs the layers still on hand, all newer layers, and the latest layer as a fallback
    price. Lines whose header has not arrived yet also stay ``live``. ``columns`` may include the
    header's unit and date.
    """
    orphan_lines = ledger.headerless_lines.selectExpr("*", "'live' AS tier")
    return union_all([assign_purchase_tiers(ledger, cutoff), orphan_lines]).select(
        *columns, "tier"
    )


def assign_purchase_tiers(ledger: Ledger | LedgerSubset, cutoff: date) -> DataFrame:
    """Like ``assign_line_tiers``, but only for lines with a header. Returns all purchase columns."""

    def assign_tiers(
        histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
    ) -> DataFrame:
        timeline = histories.scan(
            build_cumulative_timeline(histories, purchases, counts),
            peak=PrecedingMax("bought_quantity"),
            lowest_level=GroupMin("level"),
            old_layers=GroupSum(f"int(business_date < DATE '{cutoff.isoformat()}')"),
        )
        is_live = "bought_layers >= old_layers OR greatest(peak, bought_quantity) > lowest_level"
        return timeline.filter("NOT is_count").selectExpr(
            *purchases.columns, f"IF({is_live}, 'live', 'archive') AS tier"
        )

    counts = inventory_to_counts(ledger.inventory).filter(F.col("count_date") >= cutoff)
    return ledger.histories.apart(assign_tiers, ledger.purchases, counts)


def derive_missing_opening_counts(ledger: Ledger) -> DataFrame:
    """Derive an opening count from each history's first purchase if it has no count by the next day."""
    earliest_purchase = "min(struct(business_date, purchase_header_id, purchase_line_id, quantity, cost))"
    first_purchases = ledger.purchases.groupBy(*HISTORY_KEY).agg(
        F.expr(f"{earliest_purchase} AS oldest")
    )
    first_counts = ledger.inventory.groupBy(*HISTORY_KEY).agg(
        F.expr("min(business_date) AS counted")
    )
    opening_date = "date_add(oldest.business_date, 1)"
    return (
        first_purchases.join(first_counts, list(HISTORY_KEY), "left")
        .filter(f"counted IS NULL OR counted > {opening_date}")
        .selectExpr(
            "unit_id",
            "item_id",
            f"{opening_date} AS business_date",
            "oldest.quantity",
            "oldest.cost",
        )
    )
