"""Period-end warehouse jobs: cost booking, restatement and table clustering."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_ledger_cost
from stockval.ledger import LedgerSubset, Ledger
from stockval.maintenance.archive import with_archive
from stockval.maintenance.loading import batch_changes
from stockval.operators.flows import derive_missing_opening_counts
from stockval.operators.lookups import inventory_to_counts
from stockval.operators.restating import (
    find_counts_to_restate,
    get_earliest_affected_dates,
)
from stockval.operators.rows import (
    prepare_skewed_lookup,
    semi_join,
    upsert_rows,
    prefilter_for_join,
    bloom_filter_by_keys,
)
from stockval.operators.valuation import value_counts
from stockval.schema import (
    COST,
    COUNT_KEY,
    HISTORY_KEY,
    INVENTORY,
    LEDGER_TABLES,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    Table,
)
from stockval.sources.deliveries import Delivery
from stockval.sources.scratch import leaves_only_result, materialize
from stockval.sources.warehouse import Append, Replace, Upsert, Warehouse

COMPUTED_COSTS = "computed_cost"
COUNT_COSTS = "count_cost"
RESTATED_COSTS = "restated_cost"

# Sort orders that let Parquet's min/max statistics skip all but a few pages for a lookup. Each ends
# in a unique column, so files stay evenly sized even with a heavily skewed unit or document.
CLUSTERING: Mapping[Table, tuple[str, ...]] = {
    PURCHASE_HEADER: ("unit_id", "business_date", "purchase_header_id"),
    PURCHASE_LINE: ("purchase_header_id", "purchase_line_id"),
    INVENTORY: ("unit_id", "business_date", "item_id"),
}


def book_costs(warehouse: Warehouse, ledger: Ledger) -> DataFrame:
    """Replace the stored counts' placeholder costs with their FIFO cost; return those counts.

    They are also listed in ``computed_cost``. A later run takes them for placeholders again, unless
    a recount has changed them since, so a computed cost never feeds into another.
    """
    stored_counts = manual_cost_counts = ledger.inventory
    if COMPUTED_COSTS in warehouse:
        computed = warehouse.read(COMPUTED_COSTS).join(
            stored_counts, INVENTORY.columns, "left_semi"
        )
        manual_cost_counts = upsert_rows(
            stored_counts,
            computed.withColumn("cost", F.lit(0).cast(COST)),
            INVENTORY.key,
        )
    valued_placeholders = materialize(
        value_counts(
            replace(with_archive(warehouse, ledger), inventory=manual_cost_counts)
        )
        .filter("booked_cost = 0")
        .select(*COUNT_KEY, "base_quantity", as_ledger_cost(F.col("fifo")))
        .toDF(*INVENTORY.columns)
    )
    booked_counts = valued_placeholders.filter("cost != 0")
    inventory_upsert = Upsert(
        valued_placeholders.join(stored_counts, INVENTORY.columns, "left_anti"),
        INVENTORY.key,
    )
    warehouse.commit(
        {INVENTORY.name: inventory_upsert, COMPUTED_COSTS: Replace(booked_counts)}
    )
    return booked_counts


def add_opening_counts(warehouse: Warehouse, ledger: Ledger) -> DataFrame:
    """Append an opening count for every history that lacks one, and return the new counts."""
    opening_counts = materialize(
        derive_missing_opening_counts(with_archive(warehouse, ledger))
    )
    warehouse.commit(
        {INVENTORY.name: Append(opening_counts.select(*INVENTORY.columns))}
    )
    return opening_counts


def refresh_costs(warehouse: Warehouse) -> None:
    """Write every count's FIFO cost to ``count_cost``, unless it is up to date with the ledger."""
    if not warehouse.is_as_recent(COUNT_COSTS, LEDGER_TABLES):
        valuation = value_counts(
            with_archive(warehouse, Ledger.from_reader(warehouse.read))
        )
        warehouse.commit({COUNT_COSTS: Replace(valuation.select(*COUNT_KEY, "fifo"))})


@leaves_only_result
def load_and_restate(warehouse: Warehouse, purchase_feeds: Delivery) -> DataFrame:
    """Load the header and line feeds, and update ``count_cost`` in the same commit.

    Revalues only the counts that follow an accepted document in the histories it affects, and
    writes only the costs that changed. These are also logged in ``restated_cost`` and returned.
    """
    refresh_costs(warehouse)
    existing = with_archive(warehouse, Ledger.from_reader(warehouse.read))
    load_changes = batch_changes(warehouse, purchase_feeds)
    headers = load_changes[PURCHASE_HEADER.name].rows
    lines = load_changes[PURCHASE_LINE.name].rows
    ledger = Ledger(
        existing.headers.union(headers), existing.lines.union(lines), existing.inventory
    )

    header_ids = headers.select("purchase_header_id").union(
        lines.select("purchase_header_id")
    )
    affected_headers = prepare_skewed_lookup(
        semi_join(ledger.headers, header_ids, ["purchase_header_id"])
    )
    candidate_lines = bloom_filter_by_keys(
        ledger.lines, header_ids, ["purchase_header_id"]
    )
    affected_purchases = replace(
        ledger, headers=affected_headers, lines=candidate_lines
    ).purchases
    earliest_dates = materialize(get_earliest_affected_dates(affected_purchases))
    counts = materialize(find_counts_to_restate(ledger.inventory, earliest_dates))
    counts_to_revalue = inventory_to_counts(counts.filter("due"))
    histories = materialize(counts_to_revalue.select(*HISTORY_KEY).distinct())

    item_lines = prefilter_for_join(ledger.lines, histories, ["item_id"])
    pruned_ledger = replace(ledger, lines=item_lines).narrowed_to(histories)
    affected_ledger = LedgerSubset(
        bloom_filter_by_keys(pruned_ledger.purchases, histories, HISTORY_KEY),
        counts,
        pruned_ledger.histories,
    )
    new_costs = value_counts(affected_ledger).filter("due")
    old_costs = bloom_filter_by_keys(
        warehouse.read(COUNT_COSTS), counts_to_revalue, COUNT_KEY
    )
    old_costs = old_costs.withColumnRenamed("fifo", "old_fifo")
    restated = materialize(
        new_costs.join(old_costs, list(COUNT_KEY), "left")
        .selectExpr(*COUNT_KEY, "old_fifo", "fifo AS new_fifo")
        .filter("old_fifo IS DISTINCT FROM new_fifo")
    )
    cost_upsert = Upsert(restated.selectExpr(*COUNT_KEY, "new_fifo AS fifo"), COUNT_KEY)
    warehouse.commit(
        {**load_changes, COUNT_COSTS: cost_upsert, RESTATED_COSTS: Append(restated)}
    )
    return restated


def write_clustered(warehouse: Warehouse, ledger: Ledger) -> None:
    """Write the ledger range-partitioned and sorted by ``CLUSTERING``, with disjoint file ranges."""

    def build_clustered_replace(
        df: DataFrame, sort_columns: tuple[str, ...]
    ) -> Replace:
        return Replace(
            df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        )

    warehouse.commit(
        {
            table.name: build_clustered_replace(df, CLUSTERING[table])
            for table, df in ledger.tables.items()
        }
    )
