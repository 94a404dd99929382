"""Streaming jobs that value stock against a stored ledger or keep its prices up to date.

Each job reads a snapshot of the stored tables as of stream start. Restart it after a load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.ledger import HISTORIES, LedgerSubset, Ledger, join_headers
from stockval.maintenance.loading import build_quarantine_changes
from stockval.maintenance.recounts import get_latest_counts
from stockval.operators.feeds import conform, get_malformed_rows
from stockval.operators.layers import (
    allocate_layers,
    aggregate_layers,
    prune_old_purchases,
)
from stockval.operators.lookups import (
    inventory_to_counts,
    get_counts_as_of,
    build_timeline,
)
from stockval.operators.ordered import OrderedGroups
from stockval.operators.pricing import compute_fifo_cost
from stockval.operators.rows import semi_join, bloom_filter_by_keys
from stockval.operators.valuation import value_prefiltered_requests, value_new_counts
from stockval.schema import (
    COUNT_FEED,
    COUNT_KEY,
    GUID_COLUMNS,
    HISTORY_KEY,
    LAYER_ORDER,
)
from stockval.sources.layout import Layout
from stockval.sources.scratch import materialize
from stockval.sources.warehouse import Append, Change, Replace, Upsert, Warehouse
from stockval.streaming.sink import StreamJob, drop_superseded_rows
from stockval.streaming.static import StaticLedger, StaticTable

VALUED_COUNTS = "received_count_valuation"
ANSWERED_REQUESTS = "answered_request"
LAST_PRICES = "last_purchase_price"
STOCKTAKE_COUNTS = "stocktake_count"
STOCKTAKE_LAYERS = "stocktake_layer"
STOCKTAKE_COSTS = "stocktake_cost"


def count_valuation(
    warehouse: Warehouse, ledger: Ledger | LedgerSubset, count_feed: DataFrame
) -> StreamJob:
    """Build a job that values incoming counts and revalues them when a correction arrives."""
    ledger_lookup = StaticLedger(ledger)

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        counts = inventory_to_counts(get_latest_counts(batch))
        counts = drop_superseded_rows(
            counts, warehouse, VALUED_COUNTS, COUNT_KEY, latest_wins=True
        )
        valued_counts = value_new_counts(ledger_lookup.near(batch), counts).selectExpr(
            *COUNT_KEY, "base_quantity AS quantity", "fifo", "received_at", "feed_id"
        )
        quarantine_changes = build_quarantine_changes(
            warehouse, get_malformed_rows(conform(batch, COUNT_FEED))
        )
        return {
            VALUED_COUNTS: Upsert(valued_counts, COUNT_KEY, Layout(COUNT_KEY)),
            **quarantine_changes,
        }

    return StreamJob(
        "count_valuation", warehouse, count_feed, build_changes, lookups=[ledger_lookup]
    )


def build_request_valuation_job(
    warehouse: Warehouse, ledger: Ledger | LedgerSubset, requests: DataFrame
) -> StreamJob:
    """Build a job that appends one valuation per request row."""
    ledger_lookup = StaticLedger(ledger)

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        return {
            ANSWERED_REQUESTS: Append(
                value_prefiltered_requests(ledger_lookup.near(batch), batch)
            )
        }

    return StreamJob(
        "request_answers", warehouse, requests, build_changes, lookups=[ledger_lookup]
    )


def last_prices(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame
) -> StreamJob:
    """Build a job that maintains the latest purchase and total line count for each history."""
    header_lookup = StaticTable(headers, ["purchase_header_id"])

    def aggregate_latest_prices(purchases: DataFrame) -> DataFrame:
        return (
            purchases.groupBy(*HISTORY_KEY)
            .agg(
                F.max(F.struct(*LAYER_ORDER, "cost")).alias("newest"),
                F.expr("sum(line_count) AS line_count"),
            )
            .select(*HISTORY_KEY, "newest.*", "line_count")
        )

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        purchases = batch.join(header_lookup.near(batch), "purchase_header_id")
        prices = aggregate_latest_prices(purchases.withColumn("line_count", F.lit(1)))
        if LAST_PRICES in warehouse:
            existing_prices = warehouse.read(LAST_PRICES, near=purchases)
            prices = aggregate_latest_prices(
                semi_join(existing_prices, prices, HISTORY_KEY).union(prices)
            )
        return {LAST_PRICES: Upsert(prices, HISTORY_KEY, Layout(HISTORY_KEY))}

    return StreamJob(
        "last_prices", warehouse, lines, build_changes, lookups=[header_lookup]
    )


def build_stocktake_revaluation_job(
    warehouse: Warehouse,
    headers: DataFrame,
    inventory: DataFrame,
    lines: DataFrame,
    count_date: date,
) -> StreamJob:
    """Build a job that revalues one stocktake as its purchase lines arrive, in any order.

    A late return can make any older cost layer relevant again, so all layers are retained. They are
    stored in a table because per-key state would need a whole history to fit in a single value. A
    micro-batch revalues only the histories it affects. A count's cost is null until first revalued.
    """
    if warehouse.progress(STOCKTAKE_COUNTS) is None:
        stocktake_counts = get_counts_as_of(inventory, count_date).filter(
            "base_quantity IS NOT NULL"
        )
        initial_costs = inventory.filter(
            F.col("business_date") == count_date
        ).selectExpr(
            "unit_id", "item_id", "quantity", "CAST(NULL AS decimal(38,6)) AS fifo"
        )
        warehouse.commit(
            {
                STOCKTAKE_COUNTS: Replace(stocktake_counts),
                STOCKTAKE_COSTS: Replace(initial_costs),
            },
            progress={STOCKTAKE_COUNTS: count_date.toordinal()},
        )
    if warehouse.progress(STOCKTAKE_COUNTS) != count_date.toordinal():
        raise ValueError(
            f"{warehouse.root} already follows the stocktake of another date"
        )
    count_lookup = StaticTable(warehouse.read(STOCKTAKE_COUNTS), HISTORY_KEY)
    prior_headers = headers.filter(F.col("business_date") < count_date)
    header_lookup = StaticTable(prior_headers, ["purchase_header_id"])

    def join_prior_headers(batch: DataFrame) -> DataFrame:
        return join_headers(batch, header_lookup.near(batch))

    def allocate_history_layers(
        histories: OrderedGroups, timeline: DataFrame
    ) -> DataFrame:
        return allocate_layers(histories, histories.gather(timeline))

    def build_changes(purchases: DataFrame) -> dict[str, Change]:
        counts = count_lookup.near(purchases)
        non_key_columns = purchases.drop(*HISTORY_KEY).columns
        layers = new_layers = bloom_filter_by_keys(
            purchases, counts, HISTORY_KEY
        ).select(*HISTORY_KEY, *non_key_columns)
        if STOCKTAKE_LAYERS in warehouse and not warehouse.is_cleared(STOCKTAKE_LAYERS):
            existing_layers = warehouse.read(STOCKTAKE_LAYERS, near=purchases)
            layers = materialize(
                semi_join(existing_layers, purchases, HISTORY_KEY).unionByName(
                    new_layers
                )
            )
        layers, counts = prune_old_purchases(layers, counts, count_date)
        totals = aggregate_layers(
            HISTORIES.cut_for(layers).apart(
                allocate_history_layers, build_timeline(layers, counts)
            )
        )
        costs = compute_fifo_cost(
            totals.filter("base_quantity IS NOT NULL")
        ).selectExpr("unit_id", "item_id", "base_quantity AS quantity", "fifo")
        return {
            STOCKTAKE_LAYERS: Append(
                new_layers, Layout(HISTORY_KEY, kept_packed=GUID_COLUMNS)
            ),
            STOCKTAKE_COSTS: Upsert(costs, HISTORY_KEY),
        }

    lookups = [count_lookup, header_lookup]
    return StreamJob(
        "stocktake_revaluation",
        warehouse,
        lines,
        build_changes,
        join_prior_headers,
        lookups,
    )
