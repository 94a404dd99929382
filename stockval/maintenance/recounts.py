"""Upsert recounts and corrected count sheets into the stored counts.

For each unit, date and item, the most recently received row takes precedence. Files can arrive out
of order, so ``count_source`` tracks the source row of each merged count, and only a later row
replaces it. The stored counts are therefore independent of how the feed is split into deliveries,
the order of those deliveries, and how often one is replayed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.maintenance.loading import (
    QUARANTINE,
    batch_changes,
    build_quarantine_changes,
)
from stockval.operators.feeds import conform, get_malformed_rows, parse
from stockval.operators.rows import first_per_key, prefilter_for_join
from stockval.schema import COUNT_FEED, INVENTORY
from stockval.sources.deliveries import Delivery
from stockval.sources.layout import Layout
from stockval.sources.scratch import leaves_only_result, materialize
from stockval.sources.warehouse import Change, Upsert, Warehouse

COUNT_SOURCES = "count_source"

_INVENTORY_KEY = list(INVENTORY.key)
_ARRIVAL_ORDER = ("received_at", "feed_id")
_COUNT_SOURCE_LAYOUT = Layout(("unit_id", "business_date"), order=("item_id",))


def get_latest_counts(raw: DataFrame) -> DataFrame:
    """Return the most recently received well-formed count for each unit, date and item."""
    valid_rows = (
        parse(raw, COUNT_FEED).filter("well_formed").select(*COUNT_FEED.columns)
    )
    return first_per_key(valid_rows, _INVENTORY_KEY, *map(F.desc, _ARRIVAL_ORDER))


@leaves_only_result
def upsert_counts(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Upsert a count feed into the stored counts, and quarantine its malformed rows.

    Returns the counts that changed, with their ``action``: ``inserted`` or ``updated``.
    """
    changed_counts, changes = _merged(warehouse, raw)
    warehouse.commit(changes)
    return changed_counts


def changes_with_recounts(
    warehouse: Warehouse, delivery: Delivery
) -> dict[str, Change]:
    """Build the changes that load a delivery's purchases by batch and upsert its counts."""
    purchase_feeds = {
        feed: raw for feed, raw in delivery.rows.items() if feed != COUNT_FEED
    }
    purchase_changes = batch_changes(warehouse, replace(delivery, rows=purchase_feeds))
    _, count_changes = _merged(warehouse, delivery.rows[COUNT_FEED])
    rejected = purchase_changes[QUARANTINE].rows.unionByName(
        count_changes[QUARANTINE].rows
    )
    return {
        **purchase_changes,
        **count_changes,
        QUARANTINE: replace(purchase_changes[QUARANTINE], rows=rejected),
    }


def _merged(
    warehouse: Warehouse, raw: DataFrame
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the counts that ``raw`` inserts or updates, and the changes to commit."""
    latest_counts = materialize(get_latest_counts(raw))
    if COUNT_SOURCES in warehouse:
        is_newer = F.isnull("held") | (F.col("held") < F.struct(*_ARRIVAL_ORDER))
        joined = _with_stored_values(
            warehouse, COUNT_SOURCES, latest_counts, *_ARRIVAL_ORDER
        )
        latest_counts = materialize(joined.filter(is_newer).drop("held"))
    changed_counts = materialize(
        _with_stored_values(
            warehouse, INVENTORY.name, latest_counts, "quantity", "cost"
        )
        .filter("held IS DISTINCT FROM struct(quantity, cost)")
        .selectExpr(
            *INVENTORY.columns, "IF(held IS NULL, 'inserted', 'updated') AS action"
        )
    )
    return changed_counts, {
        INVENTORY.name: Upsert(changed_counts.drop("action"), _INVENTORY_KEY),
        COUNT_SOURCES: Upsert(
            latest_counts.select(*_INVENTORY_KEY, *_ARRIVAL_ORDER),
            _INVENTORY_KEY,
            _COUNT_SOURCE_LAYOUT,
        ),
        **build_quarantine_changes(
            warehouse, materialize(get_malformed_rows(conform(raw, COUNT_FEED)))
        ),
    }


def _with_stored_values(
    warehouse: Warehouse, table: str, counts: DataFrame, *columns: str
) -> DataFrame:
    """Add a ``held`` struct of ``columns`` from the matching row in ``table``, or null if none."""
    existing_rows = prefilter_for_join(
        warehouse.read(table, near=counts), counts, _INVENTORY_KEY
    )
    existing_rows = existing_rows.join(counts, _INVENTORY_KEY, "left_semi")
    return counts.join(
        existing_rows.select(*_INVENTORY_KEY, F.struct(*columns).alias("held")),
        _INVENTORY_KEY,
        "left",
    )
