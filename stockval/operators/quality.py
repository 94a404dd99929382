"""Data quality checks for rows that conform to the schema but distort a valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_quantity, as_value
from stockval.ledger import Ledger
from stockval.operators.lookups import inventory_to_counts
from stockval.operators.ordered import GroupSum, OrderedGroups, RunningSum
from stockval.operators.pricing import compute_fifo_cost
from stockval.operators.purchase_reports import aggregate_daily_purchases
from stockval.operators.rows import prepare_skewed_lookup, union_all
from stockval.operators.totals import (
    compute_on_hand_totals,
    compute_period_totals,
    compute_stored_count_totals,
)
from stockval.schema import COUNT_KEY, HISTORY_KEY, Table


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one summary row counting all rows, rows with nulls and surplus rows with duplicate keys.

    Parquet enforces neither NOT NULL nor a primary key, and every valuation relies on both.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in table.columns)
    return (
        df.groupBy(*table.key)
        .agg(
            F.expr("count(*) AS copies"), F.expr(f"count_if({has_null}) AS incomplete")
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(incomplete), 0) AS incomplete_rows",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
        )
    )


def find_integrity_issues(ledger: Ledger) -> DataFrame:
    """Return one row per issue type (``finding``) and affected header or line (``record_id``)."""
    headers, lines = ledger.headers, ledger.lines
    document_item_key = ["purchase_header_id", "item_id"]
    referenced_header_ids = lines.select("purchase_header_id").distinct()
    empty_headers = headers.join(
        referenced_header_ids, "purchase_header_id", "left_anti"
    )
    missing_headers = referenced_header_ids.join(
        headers, "purchase_header_id", "left_anti"
    )
    cost_conflicts = (
        lines.groupBy(*document_item_key)
        .agg(F.expr("min(cost) < max(cost) AS differs"))
        .filter("differs")
    )
    line_findings = {
        "orphan_line": lines.join(
            prepare_skewed_lookup(missing_headers), "purchase_header_id", "left_semi"
        ),
        "negative_quantity": lines.filter("quantity < 0"),
        "zero_quantity": lines.filter("quantity = 0"),
        "nonpositive_cost": lines.filter("cost <= 0"),
        "conflicting_cost": lines.join(
            prepare_skewed_lookup(cost_conflicts), document_item_key, "left_semi"
        ),
    }

    def label_findings(finding: str, df: DataFrame, id_column: str) -> DataFrame:
        return df.selectExpr(f"'{finding}' AS finding", f"{id_column} AS record_id")

    return union_all(
        [
            label_findings("empty_header", empty_headers, "purchase_header_id"),
            *(
                label_findings(name, df, "purchase_line_id")
                for name, df in line_findings.items()
            ),
        ]
    )


def find_duplicate_documents(ledger: Ledger) -> DataFrame:
    """Find documents with the same unit, date and lines, grouped under their lowest id.

    Documents are compared by line count, total value and two sums of independent 64-bit line
    hashes. The sums are order-independent, account for repeated lines and support map-side
    aggregation, so there is no need to collect a document's lines or compare documents pairwise.
    """

    def build_hash_sum_sql(salt: int) -> str:
        return f"sum(CAST(xxhash64({salt}, item_id, quantity, cost) AS decimal(20,0)))"

    documents = ledger.with_headers(
        ledger.lines.groupBy("purchase_header_id").agg(
            F.expr("count(*) AS line_count"),
            as_value("sum(quantity * cost)").alias("document_value"),
            F.expr(f"{build_hash_sum_sql(1)} AS first_hash"),
            F.expr(f"{build_hash_sum_sql(2)} AS second_hash"),
        )
    )
    fingerprint_columns = [
        column for column in documents.columns if column != "purchase_header_id"
    ]
    duplicate_groups = (
        documents.groupBy(*fingerprint_columns)
        .agg(
            F.expr("min(purchase_header_id) AS group_id"),
            F.expr("count(*) AS group_size"),
        )
        .filter("group_size > 1")
    )
    return documents.join(
        prepare_skewed_lookup(duplicate_groups), fingerprint_columns
    ).select(
        "purchase_header_id", "group_id", "group_size", "line_count", "document_value"
    )


def find_cost_outliers(lines: DataFrame, factor: int) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their item's exact lower median."""
    priced_lines = lines.filter("cost > 0")
    prices = priced_lines.select("item_id", "cost")
    item_groups = OrderedGroups(("item_id",), ("cost",)).cut_for(prices)
    ranked = item_groups.scan(
        prices.groupBy("item_id", "cost").agg(F.expr("count(*) AS lines")),
        rank=RunningSum("lines"),
        total=GroupSum("lines"),
    )
    medians = ranked.filter("2 * rank >= total AND 2 * (rank - lines) < total")
    return (
        priced_lines.join(
            prepare_skewed_lookup(medians.selectExpr("item_id", "cost AS median_cost")),
            "item_id",
        )
        .filter(f"cost > {factor:d} * median_cost OR {factor:d} * cost < median_cost")
        .select("purchase_line_id", "item_id", "cost", "median_cost")
    )


def find_over_allocations(ledger: Ledger) -> DataFrame:
    """Find counts allocated more than the counted quantity because a return reopened older layers."""
    totals = compute_stored_count_totals(ledger)
    return totals.filter("total_quantity > base_quantity").select(
        *COUNT_KEY,
        "base_quantity",
        as_quantity("total_quantity").alias("total_quantity"),
        as_quantity("total_quantity - base_quantity").alias("excess_quantity"),
    )


def find_tie_sensitive_counts(ledger: Ledger) -> DataFrame:
    """Return the minimum and maximum value of counts that depend on same-day receipt order.

    Each history is valued twice in one pass, with same-day receipts sorted by ascending and by
    descending cost.
    """
    ledger = ledger.receipts_only()

    def explode_sort_directions(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(-1, 1)) AS direction")

    def with_cost_rank(receipts: DataFrame) -> DataFrame:
        return explode_sort_directions(receipts).selectExpr(
            "*", "IF(direction > 0, cost, -cost) AS cost_rank"
        )

    cost_tiers = ledger.purchases.groupBy(*HISTORY_KEY, "business_date", "cost").agg(
        F.expr("sum(quantity) AS quantity")
    )
    histories = OrderedGroups(
        (*HISTORY_KEY, "direction"), ("business_date", "cost_rank")
    ).cut_for(ledger.lines, lambda sample: with_cost_rank(ledger.with_headers(sample)))
    counts = explode_sort_directions(
        inventory_to_counts(ledger.inventory).filter("base_quantity > 0")
    )
    return (
        compute_on_hand_totals(histories, with_cost_rank(cost_tiers), counts)
        .groupBy(*COUNT_KEY)
        .agg(
            as_value("min(total_cost)").alias("low_value"),
            as_value("max(total_cost)").alias("high_value"),
        )
        .filter("low_value < high_value")
    )


def find_double_counting(ledger: Ledger) -> DataFrame:
    """Find counts topped up from the previous count that also have on-hand layers predating it."""
    old_quantity = as_quantity("total_quantity - inclusive_quantity")
    old_value = as_value("total_cost - inclusive_cost")
    return (
        compute_fifo_cost(compute_period_totals(ledger))
        .select(
            *COUNT_KEY,
            "previous_date",
            as_quantity("top_up_quantity").alias("top_up_quantity"),
            old_quantity.alias("old_quantity"),
            old_value.alias("old_value"),
        )
        .filter("top_up_quantity > 0 AND old_quantity > 0")
    )


def find_counts_with_same_day_purchases(ledger: Ledger) -> DataFrame:
    """Find counts with purchases on the count date, which are excluded from their valuation."""
    daily_purchases = aggregate_daily_purchases(ledger.purchases).withColumnRenamed(
        "business_date", "count_date"
    )
    return daily_purchases.join(
        inventory_to_counts(ledger.inventory), [*HISTORY_KEY, "count_date"]
    ).select(
        *COUNT_KEY,
        "base_quantity",
        "line_count",
        as_quantity("quantity").alias("purchased_quantity"),
        as_value("value").alias("purchased_value"),
    )


def compute_control_totals(ledger: Ledger) -> DataFrame:
    """Compute row counts and purchase value per unit and date, grouping orphan lines under null."""
    document_totals = ledger.lines.groupBy("purchase_header_id").agg(
        F.expr("count(*) AS lines"), F.expr("sum(quantity * cost) AS value")
    )
    purchases = ledger.headers.join(document_totals, "purchase_header_id", "full")
    return (
        union_all([purchases, ledger.inventory])
        .groupBy("unit_id", "business_date")
        .agg(
            F.expr("count(purchase_header_id, unit_id) AS header_count"),
            F.expr("coalesce(sum(lines), 0) AS line_count"),
            as_value("coalesce(sum(value), 0)").alias("purchase_value"),
            F.expr("count(item_id) AS count_rows"),
        )
    )
