"""Generate a small random dataset with a high rate of edge cases.

It has frequent returns and zeros, values at their type's limit, IDs beyond 32 bits, lines heavily
skewed to one history and one document, and feed batches that conflict on a few keys.
All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from stockval.schema import (
    COST_WORKLIST,
    COUNT_FEED,
    HEADER_FEED,
    INVENTORY,
    LINE_FEED,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    VALUATION_REQUEST,
    WORKLIST_FEED,
    Feed,
)
from tests.tables import LedgerBuilder, Tables, guid, received_at

STOCKTAKE_DATE = date(2023, 12, 8)
UNITS = [1, 1, 2, -3, 2**40]
ITEMS = [*range(0, 24), 2**62]
QUANTITIES = [
    "0",
    "0.01",
    "1",
    "2",
    "3",
    "5",
    "5",
    "7.77",
    "10",
    "20",
    "45.5",
    "-1",
    "-5",
    "-12.5",
]
COSTS = ["0", "0.01", "1", "2.5", "2.5", "3.33", "3.34", "7.77", "12", "333"]
AGES_IN_DAYS = [
    -40,
    -9,
    -1,
    0,
    0,
    1,
    1,
    2,
    7,
    8,
    30,
    31,
    60,
    89,
    90,
    91,
    180,
    181,
    365,
    366,
    500,
]
MISSING_HEADERS = [guid(number) for number in range(900_000, 900_030)]
CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: text + "\t",
    lambda text: text + "\n",
    lambda text: "{" + text + "}",
    lambda text: text + "e1",
    lambda text: "9" * 45 + text,
    lambda text: text.replace("0", "０") + " remark" * 500,
]


def generate_edge_case_tables(seed: int) -> Tables:
    rng, builder = Random(seed), LedgerBuilder()
    _add_purchases(rng, builder)
    _add_counts(rng, builder)
    _add_lists(rng, builder)
    _add_feeds(rng, builder)
    for rows in builder.tables.values():
        rng.shuffle(rows)
    return builder.tables


def _random_date(rng: Random) -> date:
    return STOCKTAKE_DATE - timedelta(days=rng.choice(AGES_IN_DAYS))


def _add_purchases(rng: Random, builder: LedgerBuilder) -> None:
    def sample_quantity_and_cost() -> tuple[str, str]:
        return rng.choice(QUANTITIES), rng.choice(COSTS)

    for _ in range(200):
        unit, day = rng.choice(UNITS), _random_date(rng)
        lines = [
            (rng.choice(ITEMS), *sample_quantity_and_cost())
            for _ in range(rng.randrange(7))
        ]
        for _ in range(rng.choice([1] * 10 + [2, 3])):
            header_id = builder.document(unit, day)
            for line in rng.sample(lines, len(lines)):
                builder.line(header_id, *line)
    for _ in range(150):
        builder.buy(1, _random_date(rng), *sample_quantity_and_cost())
    skewed_header_id = builder.document(1, STOCKTAKE_DATE - timedelta(days=2))
    for _ in range(200):
        builder.line(skewed_header_id, 1, *sample_quantity_and_cost())
    for header_id in MISSING_HEADERS:
        builder.line(header_id, rng.choice(ITEMS), *sample_quantity_and_cost())
    builder.buy(2, _random_date(rng), "9999999999.99", "999999.99")
    builder.buy(3, _random_date(rng), "-9999999999.99", "0.07")
    builder.buy(4, _random_date(rng), "4", "-2.5")


def _add_counts(rng: Random, builder: LedgerBuilder) -> None:
    for unit in sorted({*UNITS, 9}):
        for item in [*ITEMS[1:], 77]:
            days = {_random_date(rng) for _ in range(rng.choice([0, 2, 8, 25]))}
            if rng.random() < 0.8:
                days.add(STOCKTAKE_DATE)
            for day in sorted(days):
                quantity = rng.choice(
                    [*QUANTITIES, "15", "30", "100", "400", "9999999999.99"]
                )
                builder.count(
                    item, day, quantity, rng.choice(["0", rng.choice(COSTS)]), unit
                )


def _add_lists(rng: Random, builder: LedgerBuilder) -> None:
    def sample_item_rows(item_ids: list[int], num_rows: int) -> list[tuple]:
        return [(rng.choice([*item_ids, None]),) for _ in range(num_rows)]

    builder.tables[COST_WORKLIST] = [
        (1,),
        (None,),
        *sample_item_rows([*ITEMS[:18], 77, 404], 40),
    ]
    builder.tables[WORKLIST_FEED] = [
        (None,),
        *sample_item_rows([*ITEMS[12:22], 405], 20),
    ]
    inventory_requests = [
        row[:3] for row in rng.choices(builder.tables[INVENTORY], k=300)
    ]
    random_requests = [
        (rng.choice([*UNITS, None]), rng.choice([_random_date(rng)] * 9 + [None]), item)
        for (item,) in sample_item_rows([*ITEMS, 404], 150)
    ]
    builder.tables[VALUATION_REQUEST] = (
        inventory_requests + random_requests + [(1, STOCKTAKE_DATE, 1)] * 200
    )


def _add_feeds(rng: Random, builder: LedgerBuilder) -> None:
    def fuzz_value(value: object) -> object:
        if isinstance(value, int):
            return None if rng.random() < 0.01 else value
        if rng.random() < 0.025:
            return rng.choice(CORRUPTIONS)(str(value))
        return rng.choice([str(value), str(value).upper(), f"  {value} "])

    def add_feed_row(feed: Feed, batch_id: int, hours: float, *fields: object) -> None:
        row = (
            len(builder.tables[feed]),
            batch_id,
            received_at(hours),
            *map(fuzz_value, fields),
        )
        builder.tables[feed] += [row] * rng.choice([1] * 9 + [2])

    for batch_id in range(120):
        hours = rng.randrange(0, 200, 6)
        existing_header_id = rng.choice(builder.tables[PURCHASE_HEADER])[0]
        header_id = rng.choice(
            [guid(800_000 + batch_id)] * 6 + [*rng.sample(MISSING_HEADERS, 3)]
        )
        if rng.random() < 0.85:
            delay = rng.choice([0, 0, -24, 24, -24.001, 24.001, 70])
            sent_header_id = existing_header_id if rng.random() < 0.05 else header_id
            add_feed_row(
                HEADER_FEED,
                batch_id,
                hours + delay,
                sent_header_id,
                rng.choice(UNITS),
                _random_date(rng),
            )
        for _ in range(rng.randrange(4)):
            quantity = rng.choice([*QUANTITIES, "2.005", "-2.005", "0007.004999"])
            cost = rng.choice([*COSTS * 4, "999999.994", "999999.995"])
            line_id = guid(700_000 + batch_id + rng.randrange(8))
            new_line = (line_id, header_id, rng.choice(ITEMS), quantity, cost)
            existing_line = rng.choice(builder.tables[PURCHASE_LINE])
            line = rng.choice(
                [new_line] * 25 + [existing_line, (*existing_line[:4], "9")]
            )
            add_feed_row(LINE_FEED, batch_id, hours, *line)
        for _ in range(rng.randrange(1, 4)):
            day = rng.choice([date(2024, 1, 5)] * 3 + [_random_date(rng)])
            key = (rng.choice(UNITS), day, rng.choice(ITEMS))
            add_feed_row(
                COUNT_FEED,
                batch_id,
                hours,
                *key,
                rng.choice(QUANTITIES),
                rng.choice(COSTS),
            )
