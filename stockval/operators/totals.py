"""Compute the on-hand layers for any number of counts in a single pass over the purchases.

Scanning a history newest first once per count would be quadratic. Instead, ``bought_quantity`` is a
running total, oldest first, and a count's *level* is the quantity purchased before it minus the
quantity counted. Its on-hand layers are exactly the earlier layers that end above that level.

On-hand layers therefore form contiguous runs, and a run's total is the difference of two cumulative
sums. Only the layers that cross the level are needed: a purchase that crosses it upward opens a
run, a return that crosses it downward closes one, and the count itself closes the last. Without
returns, each count needs a single crossing layer, regardless of how many layers are on hand.

For example, after buying 10 at 1.00, 20 at 2.00 and 5 at 3.00, the cumulative quantities are 10,
30 and 35 and the values 10, 50 and 65. A count of 12 has level 23. The second purchase crosses
it at a cumulative value of 50 - 7 * 2.00 = 36, so the stock cost is 65 - 36 = 29.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity
from stockval.ledger import LedgerSubset, Ledger
from stockval.operators.bands import range_join_by_band
from stockval.operators.crossings import sum_crossing_layers
from stockval.operators.lookups import (
    inventory_to_counts,
    build_timeline,
    with_previous_values,
    with_previous_count,
)
from stockval.operators.ordered import (
    PrecedingMax,
    LastNonNull,
    OrderedGroups,
    RunningSum,
)

# A crossing layer's contribution to a count's totals: the cumulative sum is added where a run ends
# and subtracted where one begins. A purchase's contribution is base + slope * the count's level.
_CROSSING_EXPRESSIONS = {
    "layers": "IF(quantity > 0, 1 - bought_layers, bought_layers - 1)",
    "quantity_base": "IF(quantity > 0, 0, bought_before)",
    "quantity_slope": "IF(quantity > 0, -1, 0)",
    "cost_base": """IF(quantity > 0,
        bought_quantity * cost - bought_value, bought_value - quantity * cost)""",
    "cost_slope": "IF(quantity > 0, -cost, 0)",
}


def _run_contribution_sql(closing_column: str, crossing_sql: str) -> str:
    """Build SQL for a row's contribution. A count with a positive quantity closes the last run."""
    return f"IF(own IS NULL, {crossing_sql}, IF(own.base_quantity > 0, own.{closing_column}, 0))"


_RUN_LAYERS_SQL = _run_contribution_sql("bought_layers", "layers")
_RUN_QUANTITY_SQL = _run_contribution_sql(
    "bought_quantity", "quantity_base + quantity_slope * level"
)
_RUN_COST_SQL = _run_contribution_sql("bought_value", "cost_base + cost_slope * level")


def build_cumulative_timeline(
    histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
) -> DataFrame:
    """Build the timeline with running purchase totals, oldest first, and each count's level."""
    timeline = histories.scan(
        histories.gather(build_timeline(purchases, counts)),
        bought_layers=RunningSum("int(NOT is_count)"),
        bought_quantity=RunningSum("quantity"),
        bought_value=RunningSum("quantity * cost"),
        last_cost=LastNonNull("cost"),
        last_count_date=PrecedingMax("count_date"),
    )
    return timeline.selectExpr(
        "*",
        "bought_quantity - quantity AS bought_before",
        "bought_quantity - base_quantity AS level",
    )


def _aggregate_runs(
    histories: OrderedGroups,
    timeline: DataFrame,
    count_columns: Sequence[str],
    subtotals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate a cumulative timeline to one row per count, with ``count_columns`` and its totals.

    ``subtotals`` maps column prefixes to SQL conditions. Each entry adds a quantity and a cost sum
    over the periods that match its condition.
    """
    count_fields = [
        name for name in count_columns if name not in (*histories.keys, "count_date")
    ]
    count_fields += ["bought_quantity", "bought_value", "last_cost"]
    agg_exprs = [f"max(own.{name}) AS {name}" for name in count_fields]
    for metric, contribution_sql in {
        "quantity": _RUN_QUANTITY_SQL,
        "cost": _RUN_COST_SQL,
    }.items():
        agg_exprs.append(
            f"IF(sum({_RUN_LAYERS_SQL}) > 0, sum({contribution_sql}), NULL) AS total_{metric}"
        )
        for name, condition in (subtotals or {}).items():
            filter_sql = f"own IS NOT NULL OR {condition}"
            agg_exprs.append(
                f"sum({contribution_sql}) FILTER (WHERE {filter_sql}) AS {name}_{metric}"
            )
    return (
        sum_crossing_layers(
            histories, timeline, _CROSSING_EXPRESSIONS, [*count_fields, "bought_layers"]
        )
        .groupBy(*histories.keys, "count_date")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_on_hand_totals(
    histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add on-hand layer totals to ``counts``, which must be distinct.

    ``total_quantity`` and ``total_cost`` are null if a count has no on-hand layers or no
    ``base_quantity``. ``bought_quantity``, ``bought_value`` and ``last_cost`` cover all purchases
    before the count.
    """
    return histories.apart(_compute_on_hand_totals, purchases, counts)


def _compute_on_hand_totals(
    histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
) -> DataFrame:
    return _aggregate_runs(
        histories,
        build_cumulative_timeline(histories, purchases, counts),
        counts.columns,
    )


def compute_stored_count_totals(ledger: Ledger | LedgerSubset) -> DataFrame:
    """Compute on-hand totals for every stored count and attach its previous count."""

    def compute_totals(
        histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
    ) -> DataFrame:
        return with_previous_count(
            _compute_on_hand_totals(histories, purchases, counts)
        )

    compact_ledger = ledger.with_short_ids()
    return compact_ledger.histories.apart(
        compute_totals,
        compact_ledger.purchases,
        inventory_to_counts(compact_ledger.inventory),
    )


def compute_period_totals(ledger: Ledger) -> DataFrame:
    """Extend ``compute_stored_count_totals`` with subtotals for stock bought in each count's period.

    ``since_quantity`` and ``since_cost`` exclude purchases made on the previous count date;
    ``inclusive_quantity`` and ``inclusive_cost`` include them.
    """
    compact_ledger = ledger.with_short_ids()
    return compact_ledger.histories.apart(
        _compute_period_totals,
        compact_ledger.purchases,
        inventory_to_counts(compact_ledger.inventory),
    )


def _compute_period_totals(
    histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
) -> DataFrame:
    on_count_day = "business_date = last_count_date"
    timeline = histories.scan(
        build_cumulative_timeline(histories, purchases, counts),
        count_day_quantity=RunningSum(f"IF({on_count_day}, quantity, 0)"),
        count_day_value=RunningSum(f"IF({on_count_day}, quantity * cost, 0)"),
    )
    totals = _aggregate_runs(
        histories,
        timeline,
        [*counts.columns, "level", "count_day_quantity", "count_day_value"],
        subtotals={
            "inclusive": "last_count_date IS NULL OR period >= last_count_date",
            "since": "last_count_date IS NULL OR period > last_count_date",
        },
    )
    totals = with_previous_values(
        with_previous_count(totals),
        earlier_quantity="bought_quantity",
        earlier_value="bought_value",
        earlier_day_quantity="count_day_quantity",
        earlier_day_value="count_day_value",
    )
    # Cumulative quantity and value at the start of each period type.
    period_starts = {
        "inclusive": ("earlier_quantity", "earlier_value"),
        "since": (
            "earlier_quantity + (count_day_quantity - earlier_day_quantity)",
            "earlier_value + (count_day_value - earlier_day_value)",
        ),
    }
    # Clip any run that is already open to the start of the period.
    return totals.withColumns(
        {
            name: F.expr(f"{name} - IF({quantity} > level, {start}, 0)")
            for period, (quantity, value) in period_starts.items()
            for name, start in {
                f"{period}_quantity": quantity,
                f"{period}_cost": value,
            }.items()
        }
    )


def compute_on_hand_layers(ledger: Ledger) -> DataFrame:
    """Return one row per count and on-hand layer, with the quantity allocated from that layer.

    Each count is range-joined from its level to the preceding peak cumulative quantity, so the
    number of candidate pairs stays close to the number of output rows.
    """
    return ledger.histories.apart(
        _compute_on_hand_layers, ledger.purchases, inventory_to_counts(ledger.inventory)
    )


def _compute_on_hand_layers(
    histories: OrderedGroups, purchases: DataFrame, counts: DataFrame
) -> DataFrame:
    timeline = build_cumulative_timeline(histories, purchases, counts)
    timeline = histories.scan(timeline, peak=PrecedingMax("bought_quantity"))
    candidate_pairs = range_join_by_band(
        histories,
        timeline.filter("NOT is_count OR level < peak"),
        start="IF(is_count, level, bought_quantity)",
        end="IF(is_count, peak, bought_quantity)",
        mark="struct(count_date, level)",
    )
    return candidate_pairs.filter(
        "business_date < mark.count_date AND bought_quantity > mark.level"
    ).select(
        "mark.count_date",
        "purchase_line_id",
        "unit_id",
        "item_id",
        "business_date",
        "cost",
        as_quantity("least(quantity, bought_quantity - mark.level)").alias(
            "taken_quantity"
        ),
    )
