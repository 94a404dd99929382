"""Costs that are carried forward from each inventory count to the next.

Each step rounds the previous result, so these costs cannot be expressed as a window sum. Purchases
are first aggregated in parallel to a few values per count. Only those aggregates are then folded
per history, which has at most one count per day regardless of its purchase volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_ledger_cost, exact_value, unit_cost
from stockval.ledger import Ledger
from stockval.operators.lookups import (
    inventory_to_counts,
    build_timeline,
    with_previous_values,
)
from stockval.operators.ordered import OrderedGroups, RunningSum
from stockval.operators.pricing import blended_cost
from stockval.operators.purchase_reports import aggregate_daily_purchases
from stockval.operators.valuation import value_counts
from stockval.schema import COUNT_KEY, HISTORY_KEY

# Appending to an array copies it, so long histories are folded in blocks of this many counts.
BLOCK_SIZE = 128


def _carry_forward(
    counts: DataFrame,
    input_columns: Sequence[str],
    result_type: str,
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute each count's ``result`` by applying ``step`` to the previous result (initially null)
    and a struct of the count's ``input_columns``."""

    def append_result(acc: Column, count_row: Column) -> Column:
        result = step(F.try_element_at(acc, F.lit(-1)), count_row)
        return F.concat(acc, F.array(result.cast(result_type)))

    def append_block(acc: Column, start: Column) -> Column:
        previous = F.array(F.try_element_at(acc, F.lit(-1)))
        block = F.aggregate(
            F.slice("counts", start, BLOCK_SIZE), previous, append_result
        )
        return F.concat(acc, F.slice(block, 2, BLOCK_SIZE))

    block_starts = F.expr(f"sequence(1, size(counts), {BLOCK_SIZE})")
    results = F.aggregate(
        block_starts, F.array().cast(f"array<{result_type}>"), append_block
    )
    return (
        counts.groupBy(*HISTORY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("count_date", *input_columns))).alias(
                "counts"
            )
        )
        .select(*HISTORY_KEY, F.inline(F.arrays_zip("counts", results.alias("result"))))
        .select(*HISTORY_KEY, "counts.*", "result")
    )


def roll_forward_count_costs(ledger: Ledger) -> DataFrame:
    """Value counts in date order, pricing top-up quantities at the previous ``settled_cost``.

    A count's settled cost is its manually booked cost or, if that is the placeholder 0, its FIFO
    cost.
    """

    def compute_costs(previous: Column, current: Column) -> Column:
        cost_with_top_up = blended_cost(
            current.total_cost,
            current.total_quantity,
            current.top_up_quantity,
            previous.settled_cost,
        )
        fifo = F.when(current.top_up_quantity.isNull(), current.fifo).otherwise(
            cost_with_top_up
        )
        settled_cost = F.when(current.booked_cost == 0, as_ledger_cost(fifo)).otherwise(
            current.booked_cost
        )
        return F.struct(fifo, settled_cost)

    count_costs = _carry_forward(
        value_counts(ledger),
        [
            "base_quantity",
            "booked_cost",
            "total_cost",
            "total_quantity",
            "top_up_quantity",
            "fifo",
        ],
        "struct<fifo: decimal(38,6), settled_cost: decimal(8,2)>",
        compute_costs,
    )
    return count_costs.selectExpr(*COUNT_KEY, "base_quantity AS quantity", "result.*")


def compute_periodic_average_cost(ledger: Ledger) -> DataFrame:
    """Return the weighted average cost of the opening stock and receipts for each count period."""
    daily_groups = OrderedGroups(HISTORY_KEY, ("business_date", "quantity"))
    running_totals = daily_groups.scan(
        build_timeline(
            aggregate_daily_purchases(ledger.receipts_only().purchases),
            inventory_to_counts(ledger.inventory),
        ),
        bought_quantity=RunningSum("quantity"),
        bought_value=RunningSum("value"),
    )
    periods = with_previous_values(
        running_totals.filter("is_count"),
        previous_quantity="base_quantity",
        earlier_quantity="bought_quantity",
        earlier_value="bought_value",
    ).selectExpr(
        *COUNT_KEY,
        "greatest(previous_quantity, 0) AS opening_quantity",
        "bought_quantity - coalesce(earlier_quantity, 0) AS received_quantity",
        "CAST(bought_value - coalesce(earlier_value, 0) AS decimal(37,8)) AS received_value",
    )

    def update_average_cost(previous_cost: Column, period: Column) -> Column:
        opening_quantity = F.when(previous_cost.isNull(), 0).otherwise(
            period.opening_quantity
        )
        opening_value = exact_value(opening_quantity, F.zeroifnull(previous_cost)).cast(
            "decimal(37,8)"
        )
        average_cost = unit_cost(
            opening_value + period.received_value,
            opening_quantity + period.received_quantity,
        )
        return F.when(period.received_quantity == 0, previous_cost).otherwise(
            average_cost
        )

    input_columns = ["opening_quantity", "received_quantity", "received_value"]
    period_costs = _carry_forward(
        periods, input_columns, "decimal(38,6)", update_average_cost
    )
    return period_costs.selectExpr(*COUNT_KEY, "result AS average_cost")
