"""Incrementally refresh a ledger and the costs of all its counts.

Run 0 values the full ledger. Each later run loads one delivery, and its work scales with that
delivery: the stored tables are clustered by their lookup keys, and only counts that the accepted
rows can affect are revalued. Each run is a single commit containing the new rows, the rejected
rows, the list of processed files, the changed costs and the run number.

Archived lines are valued like live ones, so archiving does not change stored costs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.ledger import LedgerSubset
from stockval.maintenance.loading import batch_changes
from stockval.maintenance.purchases import UNIT_PURCHASES, PurchaseStore
from stockval.maintenance.recounts import changes_with_recounts
from stockval.operators.lookups import inventory_to_counts
from stockval.operators.restating import (
    find_counts_to_restate,
    get_earliest_affected_dates,
)
from stockval.operators.rows import upsert_rows, bloom_filter_by_keys
from stockval.operators.valuation import value_counts
from stockval.schema import (
    COUNT_KEY,
    HISTORY_KEY,
    INVENTORY,
    LEDGER_TABLES,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    Table,
)
from stockval.sources.deliveries import Delivery
from stockval.sources.layout import Layout
from stockval.sources.scratch import materialize, temporary_stages
from stockval.sources.warehouse import Append, Change, Replace, Upsert, Warehouse

CURRENT_VALUATION = "current_valuation"
VALUATION_CHANGES = "valuation_change"

LEDGER_LAYOUTS: Mapping[Table, Layout] = {
    PURCHASE_HEADER: Layout(PURCHASE_HEADER.key, page_rows=1000),
    PURCHASE_LINE: Layout(PURCHASE_LINE.key, page_rows=1000),
    INVENTORY: Layout(("unit_id",), order=("item_id", "business_date"), page_rows=1000),
}
_VALUATION_LAYOUT = Layout(
    ("unit_id",), order=("item_id", "count_date"), page_rows=1000
)
_PROGRESS_KEY = "ledger_refresh"


def get_last_run(warehouse: Warehouse) -> int:
    """Return the last completed run number, or -1 before the first run and after a reset."""
    run_number = warehouse.progress(_PROGRESS_KEY)
    return -1 if run_number is None else run_number


def refresh(
    warehouse: Warehouse, delivery: Delivery, *, recounts: bool = False
) -> DataFrame:
    """Execute pending runs and return the counts that are new or changed in quantity or cost.

    Afterwards, ``current_valuation`` contains every stored count's cost and ``valuation_change``
    the changes from all runs. If another job has modified the ledger since the last run, a separate
    run first performs a full revaluation. Nothing is written if there is no new data.

    A count sheet that duplicates a stored count is rejected, or upserted if ``recounts`` is set.
    """
    last_run = get_last_run(warehouse)
    PurchaseStore(warehouse).build()
    if last_run < 0 or not warehouse.is_as_recent(CURRENT_VALUATION, LEDGER_TABLES):
        _run_full_valuation(warehouse)
    if delivery.is_new:
        build_changes = changes_with_recounts if recounts else batch_changes
        with temporary_stages():
            _load_and_revalue(warehouse, build_changes(warehouse, delivery))
    return warehouse.read(VALUATION_CHANGES).filter(F.col("run") > last_run)


@temporary_stages()
def _run_full_valuation(warehouse: Warehouse) -> None:
    ledger = LedgerSubset(
        PurchaseStore(warehouse).live_and_archived(), warehouse.read(INVENTORY)
    )
    changed_counts = valuation = materialize(_costs(value_counts(ledger)))
    if CURRENT_VALUATION in warehouse:
        changed_counts = _find_changed_counts(
            valuation, warehouse.read(CURRENT_VALUATION)
        )
    _commit_run(
        warehouse,
        changed_counts,
        {CURRENT_VALUATION: Replace(valuation, _VALUATION_LAYOUT)},
    )


def _load_and_revalue(warehouse: Warehouse, load_changes: Mapping[str, Change]) -> None:
    """Revalue each history from its earliest new row onward, using its purchases from all dates."""
    new_purchases = load_changes[UNIT_PURCHASES].rows
    new_counts = load_changes[INVENTORY.name].rows
    earliest_dates = materialize(get_earliest_affected_dates(new_purchases, new_counts))
    stored_counts = find_counts_to_restate(
        warehouse.read(INVENTORY, near=earliest_dates), earliest_dates
    )
    counts = materialize(
        upsert_rows(
            stored_counts, new_counts.withColumn("due", F.lit(True)), INVENTORY.key
        )
    )
    counts_to_revalue = inventory_to_counts(counts.filter("due"))

    purchases = (
        PurchaseStore(warehouse)
        .live_and_archived(near=counts_to_revalue)
        .unionByName(new_purchases)
    )
    valuation = value_counts(
        LedgerSubset(
            bloom_filter_by_keys(purchases, counts_to_revalue, HISTORY_KEY), counts
        )
    ).filter("due")
    previous_valuation = bloom_filter_by_keys(
        warehouse.read(CURRENT_VALUATION, near=counts_to_revalue),
        counts_to_revalue,
        COUNT_KEY,
    )
    changed_counts = materialize(
        _find_changed_counts(_costs(valuation), previous_valuation)
    )
    _commit_run(
        warehouse,
        changed_counts,
        {**load_changes, CURRENT_VALUATION: Upsert(changed_counts, COUNT_KEY)},
    )


def _costs(valuation: DataFrame) -> DataFrame:
    return valuation.selectExpr(*COUNT_KEY, "base_quantity AS quantity", "fifo")


def _find_changed_counts(valuation: DataFrame, before: DataFrame) -> DataFrame:
    """Return counts that are missing from ``before`` or differ in quantity or cost (null-safe)."""
    previous_values = before.selectExpr(*COUNT_KEY, "struct(quantity, fifo) AS held")
    joined = valuation.join(previous_values, list(COUNT_KEY), "left")
    return joined.filter("held IS DISTINCT FROM struct(quantity, fifo)").drop("held")


def _commit_run(
    warehouse: Warehouse, changed_counts: DataFrame, changes: Mapping[str, Change]
) -> None:
    run_number = get_last_run(warehouse) + 1
    log_append = Append(changed_counts.select(F.lit(run_number).alias("run"), "*"))
    warehouse.commit(
        {**changes, VALUATION_CHANGES: log_append}, progress={_PROGRESS_KEY: run_number}
    )
