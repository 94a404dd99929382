"""Streaming jobs over the raw header and line feeds: ingestion, alerts and monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.money import as_value
from stockval.functions.parsing import parse_guid
from stockval.maintenance.loading import build_quarantine_changes
from stockval.operators.feeds import conform, get_malformed_rows, parse
from stockval.operators.rows import (
    prepare_skewed_lookup,
    first_per_key,
    semi_join,
    upsert_rows,
    union_all,
)
from stockval.schema import HEADER_FEED, LINE_FEED, Feed
from stockval.sources.layout import Layout
from stockval.sources.warehouse import Append, Change, Upsert, Warehouse
from stockval.streaming.sink import StreamJob, drop_superseded_rows

RECEIVED_HEADERS = "received_header"
RECEIVED_PURCHASES = "received_purchase"
DOCUMENT_LINES = "received_document_line"
HEADER_ARRIVALS = "header_arrival"
LINE_ALERTS = "unmatched_line_alert"
SEEN_LINES = "seen_line_delivery"
FEED_HEALTH = "line_feed_health"

_HEADER_ID = ["purchase_header_id"]
_LINE_ID = ["purchase_line_id"]
_HEADER_LAYOUT = Layout(_HEADER_ID)
_RECEIVED_MICROS_SQL = "unix_micros(received_at)"


def _union_feeds(headers: DataFrame, lines: DataFrame) -> DataFrame:
    feeds = {HEADER_FEED: headers, LINE_FEED: lines}
    return union_all(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in feeds.items()
    )


def _select_feed(batch: DataFrame, feed: Feed) -> DataFrame:
    return batch.filter(f"feed = '{feed.name}'").select(*feed.columns)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _time_slot_sql(duration: timedelta) -> str:
    """Return SQL for the index of the time slot containing ``received_at``, from the Unix epoch."""
    return f"({_RECEIVED_MICROS_SQL} - pmod({_RECEIVED_MICROS_SQL}, {_to_microseconds(duration)})) div {_to_microseconds(duration)}"


def purchase_ingest(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame
) -> StreamJob:
    """Build a job that joins the earliest well-formed delivery of each line to that of its header.

    Lines and headers can arrive in either order. Unmatched lines are stored with a null unit
    instead of being buffered in a stream-stream join. That join's state could never be evicted,
    and it could not retract a row superseded by an earlier delivery that is processed out of
    order. Purchases are clustered by line ID, so an index table maps a late header to its lines.
    """

    def get_earliest_deliveries(batch: DataFrame, feed: Feed, table: str) -> DataFrame:
        df = (
            parse(_select_feed(batch, feed), feed)
            .filter("well_formed")
            .select(*feed.columns)
        )
        df = first_per_key(df, feed.target.key, "received_at", "feed_id")
        return drop_superseded_rows(
            df, warehouse, table, feed.target.key, latest_wins=False
        )

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        relevant_headers = new_headers = get_earliest_deliveries(
            batch, HEADER_FEED, RECEIVED_HEADERS
        )
        affected_lines = new_lines = get_earliest_deliveries(
            batch, LINE_FEED, RECEIVED_PURCHASES
        )
        if RECEIVED_PURCHASES in warehouse:
            header_ids = batch.select(
                parse_guid("purchase_header_id").alias("purchase_header_id")
            )
            line_index = warehouse.read(DOCUMENT_LINES, near=header_ids)
            line_index = semi_join(line_index, new_headers, _HEADER_ID)
            existing_headers = warehouse.read(RECEIVED_HEADERS, near=header_ids)
            existing_headers = semi_join(existing_headers, new_lines, _HEADER_ID)
            existing_lines = warehouse.read(RECEIVED_PURCHASES, near=line_index)
            existing_lines = semi_join(existing_lines, new_headers, _HEADER_ID)
            relevant_headers = upsert_rows(existing_headers, new_headers, _HEADER_ID)
            affected_lines = upsert_rows(
                existing_lines.select(*LINE_FEED.columns), new_lines, _LINE_ID
            )
        header_lookup = prepare_skewed_lookup(
            relevant_headers.select(*HEADER_FEED.target.columns)
        )
        purchases = affected_lines.join(header_lookup, _HEADER_ID, "left")
        malformed_rows = union_all(
            get_malformed_rows(conform(_select_feed(batch, feed), feed))
            for feed in (HEADER_FEED, LINE_FEED)
        )
        return {
            RECEIVED_HEADERS: Upsert(new_headers, _HEADER_ID, _HEADER_LAYOUT),
            RECEIVED_PURCHASES: Upsert(purchases, _LINE_ID, Layout(_LINE_ID)),
            DOCUMENT_LINES: Append(
                new_lines.select(*_HEADER_ID, *_LINE_ID), _HEADER_LAYOUT
            ),
            **build_quarantine_changes(warehouse, malformed_rows),
        }

    return StreamJob(
        "purchase_ingest", warehouse, _union_feeds(headers, lines), build_changes
    )


def read_ingested_purchases(warehouse: Warehouse) -> DataFrame:
    """Return the lines ingested by ``purchase_ingest`` whose header has arrived."""
    return (
        warehouse.read(RECEIVED_PURCHASES)
        .filter("unit_id IS NOT NULL")
        .select(*_LINE_ID, *HEADER_FEED.target.columns, "item_id", "quantity", "cost")
    )


def with_header_match(
    lines: DataFrame, arrivals: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``matched``: whether a line's header arrived within ``tolerance`` before or after it.

    Time is bucketed into slots of length ``tolerance``. Arrivals in a slot and its adjacent slots
    are aggregated into two bounds, so resent headers do not fan out the join.
    """
    tolerance_micros = _to_microseconds(tolerance)
    # Arrivals in the same or previous slot cover a prefix of it; those in the next cover a suffix.
    bounds = (
        arrivals.selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .groupBy(*_HEADER_ID, F.expr(f"{_time_slot_sql(tolerance)} + shift AS slot"))
        .agg(
            F.expr(
                f"max({_RECEIVED_MICROS_SQL} + {tolerance_micros}) FILTER (WHERE shift >= 0) AS covered_until"
            ),
            F.expr(
                f"min({_RECEIVED_MICROS_SQL} - {tolerance_micros}) FILTER (WHERE shift < 0) AS covered_from"
            ),
        )
    )
    matched_sql = f"coalesce({_RECEIVED_MICROS_SQL} <= covered_until OR {_RECEIVED_MICROS_SQL} >= covered_from, false)"
    return (
        lines.selectExpr("*", f"{_time_slot_sql(tolerance)} AS slot")
        .join(prepare_skewed_lookup(bounds), [*_HEADER_ID, "slot"], "left")
        .selectExpr(*lines.columns, f"{matched_sql} AS matched")
    )


def build_unmatched_line_alerts_job(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame, tolerance: timedelta
) -> StreamJob:
    """Build a job that alerts on each line with no header received within ``tolerance``.

    An alert is resolved if such a header is processed later. ``due_at`` is the inclusive deadline
    for receiving the header. Filter ``read_open_alerts`` on it to get only overdue alerts.
    """
    if tolerance <= timedelta(0):
        raise ValueError("the tolerance must be positive")
    line_columns = ["feed_id", "batch_id", "purchase_header_id", "received_at"]
    events = (
        _union_feeds(headers, lines)
        .withColumn("purchase_header_id", parse_guid("purchase_header_id"))
        .filter("purchase_header_id IS NOT NULL")
        .select("feed", *line_columns)
    )

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        new_headers = batch.filter(f"feed = '{HEADER_FEED.name}'")
        arrivals = new_arrivals = new_headers.select(
            *_HEADER_ID, "received_at"
        ).distinct()
        lines_to_check = (
            batch.filter(f"feed = '{LINE_FEED.name}'").select(*line_columns).distinct()
        )
        lines_to_check = lines_to_check.selectExpr("*", "false AS alerted")
        if LINE_ALERTS in warehouse:
            open_alerts = semi_join(
                read_open_alerts(warehouse, near=new_headers), new_headers, _HEADER_ID
            )
            open_alerts = open_alerts.selectExpr(*line_columns, "true AS alerted")
            lines_to_check = upsert_rows(lines_to_check, open_alerts, ["feed_id"])
            existing_arrivals = semi_join(
                warehouse.read(HEADER_ARRIVALS, near=batch), batch, _HEADER_ID
            )
            arrivals = existing_arrivals.unionByName(new_arrivals)
        alerts = (
            with_header_match(lines_to_check, arrivals, tolerance)
            .filter("alerted OR NOT matched")
            .select(
                *line_columns,
                (F.col("received_at") + tolerance).alias("due_at"),
                "matched",
            )
        )
        return {
            HEADER_ARRIVALS: Append(new_arrivals, _HEADER_LAYOUT),
            LINE_ALERTS: Upsert(alerts, ["feed_id"], _HEADER_LAYOUT),
        }

    return StreamJob("unmatched_line_alerts", warehouse, events, build_changes)


def read_open_alerts(
    warehouse: Warehouse, *, near: DataFrame | None = None
) -> DataFrame:
    """Return the unresolved alerts from ``build_unmatched_line_alerts_job``."""
    return warehouse.read(LINE_ALERTS, near=near).filter("NOT matched").drop("matched")


def build_feed_health_job(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Build a job that tracks the line feed's volume, duplicates, malformed rows and value.

    Metrics are grouped by UTC day of receipt. Duplicates are counted map-side and then checked
    against a table of previously seen rows. A streaming ``dropDuplicates`` would shuffle every
    copy of a repeatedly retried row to a single task.
    """

    def deduplicate_with_counts(batch: DataFrame) -> DataFrame:
        df = parse(batch, LINE_FEED).selectExpr(
            "feed_id",
            f"date_from_unix_date(int({_time_slot_sql(timedelta(days=1))})) AS received_date",
            "well_formed",
            "IF(well_formed, quantity * cost, 0) AS value",
        )
        return df.groupBy(*df.columns).agg(F.expr("count(*) AS delivered_rows"))

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        partial_metrics = [batch.select("received_date", "delivered_rows")]
        if SEEN_LINES in warehouse:
            # Duplicates share a received_date, so files for earlier dates can be skipped.
            (min_date,) = batch.selectExpr("min(received_date)").first()
            is_recent = F.col("received_date") >= min_date
            partial_metrics.append(warehouse.read(FEED_HEALTH).filter(is_recent))
            batch = batch.join(
                warehouse.read(SEEN_LINES).filter(is_recent), "feed_id", "left_anti"
            )
        new_row_metrics = batch.selectExpr(
            "received_date",
            "1 AS distinct_rows",
            "int(NOT well_formed) AS malformed_rows",
            "value AS received_value",
        )
        daily_metrics = (
            union_all([*partial_metrics, new_row_metrics])
            .groupBy("received_date")
            .agg(
                F.expr("sum(delivered_rows) AS delivered_rows"),
                F.expr("sum(distinct_rows) AS distinct_rows"),
                F.expr("sum(malformed_rows) AS malformed_rows"),
                as_value("sum(received_value)").alias("received_value"),
            )
        )
        return {
            SEEN_LINES: Append(batch.select("feed_id", "received_date")),
            FEED_HEALTH: Upsert(daily_metrics, ["received_date"]),
        }

    return StreamJob(
        "feed_health", warehouse, lines, build_changes, prepare=deduplicate_with_counts
    )
