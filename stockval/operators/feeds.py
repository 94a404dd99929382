"""Parse raw feeds into typed rows and report data quality issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from stockval.functions.money import as_value
from stockval.functions.parsing import is_amount, parse_field
from stockval.operators.rows import (
    prefilter_by_values,
    split_by_bloom_filter,
    union_all,
)
from stockval.schema import DELIVERY_TYPES, Feed, Table
from stockval.session import fits_broadcast


def parse(raw: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's fields to their ledger types, or null on failure. Also supports streaming input.

    Adds ``feed``, the original field values (``raw_row``), ``failing_columns`` and ``well_formed``.
    """
    columns = feed.target.columns
    raw_entries = ", ".join(f"'{name}', string({name})" for name in columns)
    failing_columns = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in columns
    )
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    parsed = raw.withColumns(
        {
            "feed": F.lit(feed.name),
            "raw_row": F.expr(f"map({raw_entries})"),
            **{field.name: parse_field(field) for field in feed.target.schema},
        }
    )
    return parsed.selectExpr(
        "*",
        f"concat_ws(', ', {failing_columns}) AS failing_columns",
        f"{all_not_null} AS well_formed",
    )


def conform(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate the raw rows and ``parse`` them."""
    return parse(raw.distinct(), feed)


def conform_stored(raw: DataFrame, feed: Feed) -> DataFrame:
    """``conform`` input that is cheap to re-read. Large inputs shuffle only candidate duplicates."""
    if fits_broadcast(raw):
        return conform(raw, feed)
    duplicate_keys = raw.groupBy(*feed.key).count().filter("count > 1")
    candidate_duplicates, unique_rows = split_by_bloom_filter(
        raw, duplicate_keys, feed.key
    )
    return parse(unique_rows, feed).unionByName(conform(candidate_duplicates, feed))


def to_quarantine_rows(parsed: DataFrame, reason: Column) -> DataFrame:
    """Project parsed rows to the quarantine schema for review by their sender."""
    return parsed.select(
        "feed", *DELIVERY_TYPES, reason.alias("reason"), "failing_columns", "raw_row"
    )


def get_malformed_rows(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows in the quarantine schema."""
    return to_quarantine_rows(parsed.filter("NOT well_formed"), F.lit("malformed"))


def count_column_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows with a ``missing``, ``malformed`` or ``overflow`` value, per column."""

    def classify_violation(field: StructField) -> Column:
        rule = F.when(F.isnull(field.name), "missing").when(
            parse_field(field).isNotNull(), None
        )
        if isinstance(field.dataType, DecimalType):
            rule = rule.when(is_amount(field.name), "overflow")
        return rule.otherwise("malformed").alias(field.name)

    # Deduplicate last so that only the violations are shuffled.
    return (
        raw.select("feed_id", *map(classify_violation, feed.target.schema))
        .unpivot("feed_id", feed.target.columns, "column_name", "rule")
        .filter("rule IS NOT NULL")
        .groupBy(F.lit(feed.name).alias("feed"), "column_name", "rule")
        .agg(F.expr("count(DISTINCT feed_id) AS n"))
    )


def key_text(table: Table) -> Column:
    """Return a table's primary key as a pipe-delimited string."""
    return F.concat_ws("|", *table.key).alias("key_text")


def find_key_conflicts(
    conformed: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return feed keys that are duplicated or already stored, with ``stored_rows`` and ``feed_rows``.

    The table is first semi-joined to the feed's keys, so it is never shuffled for a small feed.
    """
    key_columns = list(table.key)
    incoming_keys = (
        conformed.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.expr("count(*) AS feed_rows"))
    )
    existing_keys = stored.select(*key_columns).join(
        incoming_keys, key_columns, "left_semi"
    )
    return (
        union_all([incoming_keys, existing_keys])
        .groupBy(*key_columns)
        .agg(
            F.expr("count_if(feed_rows IS NULL) AS stored_rows"),
            F.expr("sum(feed_rows) AS feed_rows"),
        )
        .filter("stored_rows + feed_rows > 1")
    )


def reconcile_lines(conformed: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Classify each well-formed line as ``new``, ``identical`` to a stored line or ``changed``."""
    payload = "struct(purchase_header_id, item_id, quantity, cost)"
    incoming = conformed.filter("well_formed").selectExpr(
        "feed_id", "purchase_line_id", f"{payload} AS sent"
    )
    existing = prefilter_by_values(
        stored_lines, conformed, "purchase_line_id"
    ).selectExpr("purchase_line_id", f"{payload} AS held")
    status = """CASE WHEN held IS NULL THEN 'new'
        WHEN held = sent THEN 'identical' ELSE 'changed' END"""
    difference = as_value("sent.quantity * sent.cost - held.quantity * held.cost")
    return incoming.join(existing, "purchase_line_id", "left").select(
        "feed_id",
        "purchase_line_id",
        F.expr(f"{status} AS status"),
        difference.alias("value_difference"),
    )
