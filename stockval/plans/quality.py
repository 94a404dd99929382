"""Data quality jobs that check the feeds before loading and the ledger before valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.operators import admission, feeds, quality
from stockval.operators.rows import union_all
from stockval.plans.inputs import open_feeds, open_ledger, open_tables
from stockval.schema import DELIVERY_TYPES, FEEDS, LINE_FEED, PURCHASE_LINE, Feed
from stockval.sources.scratch import materialize_all


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are missing, malformed or overflow their type, per feed and column."""
    read = open_tables(spark, data_dir)
    return union_all(feeds.count_column_violations(read(feed), feed) for feed in FEEDS)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary keys that would be duplicated if every feed row were loaded."""
    read = open_tables(spark, data_dir)

    def find_feed_conflicts(feed: Feed) -> DataFrame:
        table = feed.target
        feed_keys = (
            feeds.parse(read(feed), feed).select("feed_id", *table.key).distinct()
        )
        return feeds.find_key_conflicts(feed_keys, read(table), table).select(
            F.lit(table.name).alias("table_name"),
            feeds.key_text(table),
            "stored_rows",
            "feed_rows",
        )

    return union_all(map(find_feed_conflicts, FEEDS))


def batch_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report which batches would be accepted, with any rejection reasons."""
    conformed_feeds = materialize_all(
        {
            feed: feeds.conform(df, feed).select(
                *DELIVERY_TYPES, *feed.target.key, "well_formed"
            )
            for feed, df in open_feeds(spark, data_dir, *FEEDS).items()
        }
    )
    validation_results = admission.validate_batches(
        conformed_feeds, open_ledger(spark, data_dir).tables
    )
    return validation_results.drop("fingerprint")


def feed_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming lines as new, harmless duplicates, or in conflict with the ledger."""
    read = open_tables(spark, data_dir)
    return feeds.reconcile_lines(
        feeds.conform(read(LINE_FEED), LINE_FEED), read(PURCHASE_LINE)
    )


def ledger_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with nulls and with duplicate primary keys per ledger table. Both should be 0."""
    tables = open_ledger(spark, data_dir).tables
    return union_all(
        quality.count_constraint_violations(df, table) for table, df in tables.items()
    )


def ledger_integrity_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty documents, orphaned lines, and lines with a suspect quantity or cost."""
    return quality.find_integrity_issues(open_ledger(spark, data_dir))


def duplicate_purchase_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents duplicated under different ids, which double-counts their cost layers."""
    return quality.find_duplicate_documents(open_ledger(spark, data_dir))


def purchase_cost_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10
) -> DataFrame:
    """Find lines whose cost is far enough from the item's median to suggest a data entry error."""
    return quality.find_cost_outliers(
        open_tables(spark, data_dir)(PURCHASE_LINE), factor
    )


def over_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts whose allocated layers exceed their quantity, which fails a strict valuation."""
    return quality.find_over_allocations(open_ledger(spark, data_dir))


def tie_sensitive_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts whose value depends on same-day purchase ordering, with the min and max value."""
    return quality.find_tie_sensitive_counts(open_ledger(spark, data_dir))


def double_counted_top_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valuations that may double-count stock as an old purchase and in the previous count."""
    return quality.find_double_counting(open_ledger(spark, data_dir))


def count_day_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cut-off test: find counts with same-day purchases, which their valuation excludes."""
    return quality.find_counts_with_same_day_purchases(open_ledger(spark, data_dir))
