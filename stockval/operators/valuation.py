"""FIFO valuation of a worklist, a stocktake, a list of requests or every count in a ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.ledger import LedgerSubset, Ledger
from stockval.operators.flows import with_net_quantity
from stockval.operators.layers import (
    allocate_layers,
    aggregate_layers,
    build_stocktake_layers,
)
from stockval.operators.lookups import (
    get_counts_as_of,
    deduplicate_requests,
    build_timeline,
    with_stored_counts,
)
from stockval.operators.ordered import OrderedGroups
from stockval.operators.pricing import compute_fifo_cost, compute_fifo_cost_since_count
from stockval.operators.rows import semi_join
from stockval.operators.totals import (
    compute_on_hand_totals,
    compute_period_totals,
    compute_stored_count_totals,
)
from stockval.schema import COUNT_KEY


def _compute_worklist_totals(
    ledger: Ledger | LedgerSubset, worklist: DataFrame, unit_id: int, count_date: date
) -> DataFrame:
    layers = build_stocktake_layers(
        ledger.unit_excerpt(unit_id, count_date, worklist), count_date
    )
    return worklist.select("item_id").join(aggregate_layers(layers), "item_id", "left")


def value_worklist(
    ledger: Ledger | LedgerSubset,
    worklist: DataFrame,
    unit_id: int,
    count_date: date,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return ``item_id`` and ``fifo`` for every worklist row, for the given unit and date."""
    totals = _compute_worklist_totals(ledger, worklist, unit_id, count_date)
    return compute_fifo_cost(totals, strict=strict).select("item_id", "fifo")


def value_worklist_since_count(
    ledger: Ledger | LedgerSubset,
    worklist: DataFrame,
    unit_id: int,
    count_date: date,
    *,
    include_count_day: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Like ``value_worklist``, but use only the purchases made since each item's previous count."""
    totals = _compute_worklist_totals(ledger, worklist, unit_id, count_date)
    valuations = compute_fifo_cost_since_count(
        totals, include_count_day=include_count_day, strict=strict
    )
    return valuations.select("item_id", "fifo")


def value_stocktake(ledger: Ledger | LedgerSubset, count_date: date) -> DataFrame:
    """Value, as of ``count_date``, every history with a purchase before it or a count on or before it."""
    return compute_fifo_cost(
        aggregate_layers(build_stocktake_layers(ledger, count_date))
    )


def value_worklist_in_all_units(
    ledger: Ledger, worklist: DataFrame, count_date: date
) -> DataFrame:
    """Return ``unit_id``, ``item_id`` and ``fifo`` for every worklist row and matching unit.

    A unit matches if it purchased the item before ``count_date`` or counted it on that date. An
    unmatched worklist row appears once in the result, with a null ``unit_id``.
    """
    unit_valuations = value_stocktake(ledger.narrowed_to(worklist), count_date).filter(
        "base_quantity IS NOT NULL OR last_cost IS NOT NULL"
    )
    return worklist.join(unit_valuations, "item_id", "left").select(
        "unit_id", "item_id", "fifo"
    )


def value_stocktake_net(ledger: Ledger, count_date: date) -> DataFrame:
    """Value the counts on ``count_date`` using receipts net of returns made before that date.

    The fallback price is the booked cost of the latest purchase, regardless of its net quantity.
    """

    def allocate_net_layers(histories: OrderedGroups, timeline: DataFrame) -> DataFrame:
        # A line with a null quantity is never allocated, but can still be the latest purchase.
        netted = with_net_quantity(histories, timeline)
        net_quantity = F.expr("nullif(net_quantity, 0)")
        return allocate_layers(histories, netted.withColumn("quantity", net_quantity))

    ledger = ledger.at_start_of(count_date)
    timeline = build_timeline(
        ledger.purchases, get_counts_as_of(ledger.inventory, count_date)
    )
    layers = ledger.histories.apart(allocate_net_layers, timeline)
    return compute_fifo_cost(aggregate_layers(layers)).filter(
        "base_quantity IS NOT NULL"
    )


def value_counts(ledger: Ledger | LedgerSubset) -> DataFrame:
    """Return every stored count with its layer totals, previous count and FIFO cost."""
    return compute_fifo_cost(compute_stored_count_totals(ledger))


def value_listed_counts(
    ledger: Ledger | LedgerSubset, worklist: DataFrame
) -> DataFrame:
    """Return one row per stored count of a worklist item, with ``quantity``, ``cost`` and ``fifo``."""
    valuations = semi_join(
        value_counts(ledger.narrowed_to(worklist)), worklist, ["item_id"]
    )
    return valuations.selectExpr(
        *COUNT_KEY, "base_quantity AS quantity", "booked_cost AS cost", "fifo"
    )


def _compute_request_totals(
    ledger: Ledger | LedgerSubset, requests: DataFrame
) -> DataFrame:
    counts = with_stored_counts(deduplicate_requests(requests), ledger.inventory)
    counts = counts.withColumnRenamed("stored_quantity", "base_quantity")
    totals = compute_on_hand_totals(ledger.histories, ledger.purchases, counts)
    return requests.select(*COUNT_KEY).join(totals, list(COUNT_KEY), "left")


def value_requests(
    ledger: Ledger | LedgerSubset, requests: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return every request row with its ``fifo`` cost, for any mix of units, dates and items."""
    return value_prefiltered_requests(
        ledger.narrowed_to(requests), requests, strict=strict
    )


def value_prefiltered_requests(
    ledger: Ledger | LedgerSubset, requests: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Like ``value_requests``, but for a ledger that is already filtered to the requests."""
    return compute_fifo_cost(
        _compute_request_totals(ledger, requests), strict=strict
    ).select(*COUNT_KEY, "fifo")


def find_requests_without_layers(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Return the request rows that have no on-hand layers, with the first applicable ``reason``."""
    reason_sql = """CASE
        WHEN unit_id IS NULL OR count_date IS NULL OR item_id IS NULL THEN 'incomplete'
        WHEN last_cost IS NULL THEN 'no_purchases'
        WHEN base_quantity IS NULL THEN 'no_count'
        ELSE 'no_stock' END"""
    totals = _compute_request_totals(ledger.narrowed_to(requests), requests)
    return totals.filter("total_quantity IS NULL").selectExpr(
        *COUNT_KEY, f"{reason_sql} AS reason"
    )


def value_new_counts(ledger: Ledger | LedgerSubset, counts: DataFrame) -> DataFrame:
    """Value distinct ``counts``, stored or not, looking up previous counts in the ledger."""
    counts = with_stored_counts(counts, ledger.inventory)
    return compute_fifo_cost(
        compute_on_hand_totals(ledger.histories, ledger.purchases, counts)
    )


def compare_valuation_methods(ledger: Ledger) -> DataFrame:
    """Compare each count's full-history cost with its period-only cost, both excluding and
    including purchases made on the previous count date."""
    valuations = compute_fifo_cost(compute_period_totals(ledger)).withColumnRenamed(
        "fifo", "full_fifo"
    )
    valuations = compute_fifo_cost_since_count(valuations).withColumnRenamed(
        "fifo", "since_count_fifo"
    )
    valuations = compute_fifo_cost_since_count(valuations, include_count_day=True)
    return valuations.select(
        *COUNT_KEY,
        F.expr("full_fifo AS fifo"),
        "since_count_fifo",
        F.expr("fifo AS inclusive_fifo"),
        F.expr(
            "NOT (full_fifo <=> since_count_fifo AND full_fifo <=> fifo) AS differs"
        ),
    )
