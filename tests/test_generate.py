from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from stockval.functions.draws import ValueRange
from stockval.operators.generate import (
    SeedSpec,
    generate_headers,
    generate_ledger,
    generate_purchases,
    generate_worklist,
    randomize_order,
    generate_units,
)
from tests.compare import collect_rows

pytestmark = pytest.mark.side_by_side

SPEC = SeedSpec(item_count=20, start=date(2024, 1, 1), end=date(2024, 3, 1))


def test_rows_depend_on_seed_not_partitioning(spark):
    def generate_lines(spec, num_partitions):
        headers = generate_headers(generate_units(spark, 2), spec).repartition(
            num_partitions
        )
        return sorted(collect_rows(generate_purchases(headers, spec)))

    baseline = generate_lines(SPEC, num_partitions=1)
    assert baseline == generate_lines(SPEC, num_partitions=3)
    assert not set(baseline) & set(
        generate_lines(replace(SPEC, seed=1), num_partitions=1)
    )


def test_quantity_and_cost_have_independent_precision(spark):
    quantities = ValueRange(1, 2, whole=False)
    costs = ValueRange(3, 4, whole=True)
    spec = replace(SPEC, quantities=quantities, costs=costs)
    lines = generate_ledger(generate_units(spark, 2), spec).lines.collect()
    assert {line.quantity for line in lines} == {
        Decimal(cents) / 100 for cents in range(100, 201)
    }
    assert {line.cost for line in lines} == {3, 4}


def test_worklist_order_is_randomized(spark):
    items = [
        row.item_id
        for row in randomize_order(generate_worklist(spark, SPEC), seed=0).collect()
    ]
    assert items != sorted(items) == list(range(1, 21))


@pytest.mark.parametrize("fault", [{"end": SPEC.start}, {"item_count": 0}])
def test_empty_seed_spec_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(SPEC, **fault)
