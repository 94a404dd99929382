"""Compare the set-based operators with row-by-row reference implementations using exact fractions."""

from __future__ import annotations

from collections import defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from stockval.operators.carry import (
    compute_periodic_average_cost,
    roll_forward_count_costs,
)
from stockval.operators.crossings import sum_crossing_layers
from stockval.operators.flows import compute_consumed_layers, compute_net_receipts
from stockval.operators.lookups import inventory_to_counts
from stockval.operators.ordered import SLICE_ROWS_SETTING
from stockval.operators.totals import build_cumulative_timeline, compute_on_hand_layers
from stockval.operators.valuation import value_counts
from stockval.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE
from tests.compare import assert_same_rows, collect_rows
from tests.tables import LedgerBuilder

pytestmark = pytest.mark.side_by_side

FIRST_DAY = date(2020, 1, 1)


@pytest.fixture(scope="module")
def built():
    """Build many short item histories with small integer quantities to hit every boundary exactly,
    plus one with many lines and one whose daily counts form a long chain of top-ups."""
    rng, builder = Random(7), LedgerBuilder()
    for item in range(300):
        for _ in range(800 if item == 0 else rng.randrange(9)):
            day = FIRST_DAY + timedelta(days=rng.randrange(6))
            builder.buy(
                item, day, rng.randint(-4, 5), rng.choice(["0", "1.01", "3.33", "7"])
            )
        for offset in rng.sample(range(8), 8 if item == 0 else rng.randrange(6)):
            day = FIRST_DAY + timedelta(days=offset)
            builder.count(item, day, rng.randint(-3, 12), rng.choice(["0", "0", "2.5"]))
    for offset in range(1500):
        builder.count(
            -1,
            FIRST_DAY + timedelta(days=offset),
            5000 + offset % 7,
            0 if offset else 900,
        )
        if offset % 300 == 0:
            builder.buy(-1, FIRST_DAY + timedelta(days=offset), 3, 11 + offset)
    return builder


@pytest.fixture(scope="module")
def histories(built):
    """Map each item to its purchases (date, line id, quantity, cost) and counts, both oldest first."""
    dates_by_header = {
        header_id: day for header_id, _, day in built.tables[PURCHASE_HEADER]
    }
    purchases = defaultdict(list)
    counts = defaultdict(list)
    for line_id, header_id, item, quantity, cost in built.tables[PURCHASE_LINE]:
        purchases[item].append((dates_by_header[header_id], line_id, quantity, cost))
    for _, day, item, quantity, cost in built.tables[INVENTORY]:
        counts[item].append((day, quantity, cost))
    return {
        item: (sorted(purchases[item]), sorted(counts[item]))
        for item in {*purchases, *counts}
    }


@pytest.fixture(scope="module")
def ledger(built, slicing_spark):
    sliced_ledger = built.ledger(slicing_spark)
    assert sliced_ledger.histories.most_cuts > 1
    return sliced_ledger


def divide_half_up(value, divisor, places):
    if divisor == 0:
        return None
    scaled = Fraction(value) / Fraction(divisor) * 10**places
    return Decimal(
        int(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
    ).scaleb(-places)


def get_receipts_between(purchases, start_date, end_date):
    return [
        purchase
        for purchase in purchases
        if start_date <= purchase[0] < end_date and purchase[2] > 0
    ]


def allocate_to_latest_purchases(purchases, count_date, counted_quantity):
    running_quantity = 0
    for purchase_date, line_id, quantity, cost in reversed(purchases):
        if purchase_date < count_date:
            if running_quantity < counted_quantity:
                yield line_id, min(quantity, counted_quantity - running_quantity), cost
            running_quantity += quantity


def fifo(purchases, count_date, counted_quantity, previous_count):
    layers = list(allocate_to_latest_purchases(purchases, count_date, counted_quantity))
    if not layers:
        return next(
            (
                cost
                for purchase_date, _, _, cost in reversed(purchases)
                if purchase_date < count_date
            ),
            None,
        )
    total_quantity = sum(quantity for _, quantity, _ in layers)
    total_value = sum(quantity * cost for _, quantity, cost in layers)
    if total_quantity == counted_quantity:
        return divide_half_up(total_value, total_quantity, 6)
    if total_quantity > counted_quantity or previous_count is None:
        return None
    top_up = min(previous_count[0], counted_quantity - total_quantity)
    return divide_half_up(
        total_value + top_up * previous_count[1], total_quantity + top_up, 6
    )


def test_on_hand_layers_match_reference(ledger, histories):
    expected = [
        (count_date, line_id, taken_quantity)
        for purchases, counts in histories.values()
        for count_date, counted_quantity, _ in counts
        for line_id, taken_quantity, _ in allocate_to_latest_purchases(
            purchases, count_date, counted_quantity
        )
    ]
    actual_df = compute_on_hand_layers(ledger).select(
        "count_date", "purchase_line_id", "taken_quantity"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_sliced_history_with_offsetting_returns(spark):
    """Each count gets at most two sums per period, even when nearly every line crosses every threshold."""
    session = spark.newSession()
    rng = Random(5)
    builder = LedgerBuilder()
    purchases = []
    session.conf.set(SLICE_ROWS_SETTING, "200")
    for index in range(4000):
        day, cost = FIRST_DAY + timedelta(days=index // 99), Decimal(rng.randint(1, 9))
        quantity = -100 if index % 2 else 100
        purchases.append((day, builder.buy(1, day, quantity, cost), quantity, cost))
    counts = [
        (FIRST_DAY + timedelta(days=d), rng.randint(-99, 99)) for d in range(0, 42, 3)
    ]
    expected, previous_count = [], None
    for day, counted_quantity in counts:
        builder.count(1, day, counted_quantity, 2)
        taken_quantities = [
            quantity
            for _, quantity, _ in allocate_to_latest_purchases(
                purchases, day, counted_quantity
            )
        ]
        total_quantity = sum(taken_quantities) if taken_quantities else None
        expected.append(
            (
                day,
                total_quantity,
                fifo(purchases, day, counted_quantity, previous_count),
            )
        )
        previous_count = counted_quantity, 2
    ledger = builder.ledger(session)
    assert ledger.histories.most_cuts > 8
    valued_df = value_counts(ledger).select("count_date", "total_quantity", "fifo")
    assert_same_rows(collect_rows(valued_df), expected)

    def count_crossing_lines(groups, *dfs):
        return sum_crossing_layers(
            groups, build_cumulative_timeline(groups, *dfs), {"lines": "1"}, []
        )

    sums_df = ledger.histories.apart(
        count_crossing_lines, ledger.purchases, inventory_to_counts(ledger.inventory)
    )
    row_count, line_count = (
        sums_df.filter("own IS NULL").selectExpr("count(*)", "sum(lines)").first()
    )
    assert row_count <= len(counts) ** 2 and line_count > 10_000


def test_rolled_forward_costs_match_reference(ledger, histories):
    expected = []
    for item, (purchases, counts) in histories.items():
        previous_count = None
        for count_date, counted_quantity, booked_cost in counts:
            fifo_cost = fifo(purchases, count_date, counted_quantity, previous_count)
            settled_cost = booked_cost or divide_half_up(fifo_cost or 0, 1, 2)
            expected.append(
                (1, count_date, item, counted_quantity, fifo_cost, settled_cost)
            )
            previous_count = counted_quantity, settled_cost
    assert_same_rows(collect_rows(roll_forward_count_costs(ledger)), expected)


def test_periodic_average_cost_matches_reference(ledger, histories):
    expected = []
    for item, (purchases, counts) in histories.items():
        average_cost, opening_quantity, period_start = None, 0, date.min
        for count_date, counted_quantity, _ in counts:
            layers = [
                (q, cost)
                for _, _, q, cost in get_receipts_between(
                    purchases, period_start, count_date
                )
            ]
            if opening_quantity > 0 and average_cost is not None:
                layers.append((opening_quantity, average_cost))
            if layers:
                average_cost = divide_half_up(
                    sum(q * cost for q, cost in layers), sum(q for q, _ in layers), 6
                )
            expected.append((1, count_date, item, average_cost))
            opening_quantity, period_start = counted_quantity, count_date
    assert_same_rows(collect_rows(compute_periodic_average_cost(ledger)), expected)


def test_returns_offset_latest_receipts_first(ledger, histories):
    net_quantities = {}
    for purchases, _ in histories.values():
        stack = []
        for _, line_id, quantity, _ in purchases:
            if quantity > 0:
                net_quantities[line_id] = quantity
                stack.append(line_id)
            while quantity < 0 and stack:
                returned_quantity = min(net_quantities[stack[-1]], -quantity)
                net_quantities[stack[-1]] -= returned_quantity
                quantity += returned_quantity
                if net_quantities[stack[-1]] == 0:
                    stack.pop()
    actual_df = compute_net_receipts(ledger).select("purchase_line_id", "net_quantity")
    assert_same_rows(collect_rows(actual_df), net_quantities.items())


def test_oldest_receipts_are_consumed_first(ledger, histories):
    expected = []
    for purchases, counts in histories.values():
        on_hand_layers, period_start = deque(), date.min
        for count_date, counted_quantity, _ in counts:
            on_hand_layers.extend(
                (line_id, q)
                for _, line_id, q, _ in get_receipts_between(
                    purchases, period_start, count_date
                )
            )
            quantity_to_consume, period_start = (
                sum(q for _, q in on_hand_layers) - max(counted_quantity, 0),
                count_date,
            )
            while quantity_to_consume > 0:
                line_id, quantity = on_hand_layers.popleft()
                expected.append(
                    (count_date, line_id, min(quantity, quantity_to_consume))
                )
                if quantity > quantity_to_consume:
                    on_hand_layers.appendleft((line_id, quantity - quantity_to_consume))
                quantity_to_consume -= quantity
    actual_df = compute_consumed_layers(ledger).select(
        "count_date", "purchase_line_id", "used_quantity"
    )
    assert_same_rows(collect_rows(actual_df), expected)
