"""Generate synthetic ledgers of any size for load tests. Output is deterministic for a seed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockval.functions.draws import ValueRange, random_amount, random_guid, seeded_hash
from stockval.ledger import Ledger
from stockval.schema import COST, INVENTORY, PURCHASE_HEADER, PURCHASE_LINE, QUANTITY

LINES_PER_TASK = 2_000_000

_DOCUMENT_KEY = ("unit_id", "business_date")
_LINE_KEY = (*_DOCUMENT_KEY, "item_id")


@dataclass(frozen=True)
class SeedSpec:
    """Settings for synthetic data. The defaults produce 548,100 purchase lines per unit."""

    seed: int = 0
    item_count: int = 300
    start: date = date(2019, 1, 1)
    end: date = date(2024, 1, 1)
    quantities: ValueRange = ValueRange(10, 100, whole=True)
    costs: ValueRange = ValueRange(5, 100, whole=False)
    closing_quantity: int = 1000

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the start {self.start} must lie before the end {self.end}"
            )
        if self.item_count < 1:
            raise ValueError("there must be at least one item")


def generate_units(spark: SparkSession, count: int = 10, offset: int = 0) -> DataFrame:
    """Generate unit IDs from ``offset + 1`` to ``offset + count``, inclusive."""
    return spark.range(offset + 1, offset + count + 1).toDF("unit_id")


def generate_headers(units: DataFrame, spec: SeedSpec) -> DataFrame:
    """Generate one purchase header per unit and day, from ``start - 1`` through ``end - 1``."""
    first_date, last_date = (
        F.lit(day - timedelta(days=1)) for day in (spec.start, spec.end)
    )
    return (
        units.select(
            "unit_id",
            F.explode(F.sequence(first_date, last_date)).alias("business_date"),
        )
        .withColumn(
            "purchase_header_id", random_guid(spec.seed, "header", *_DOCUMENT_KEY)
        )
        .select(*PURCHASE_HEADER.columns)
    )


def generate_purchases(headers: DataFrame, spec: SeedSpec) -> DataFrame:
    """Generate one purchase line per header and item, including the header's unit and date."""
    item_ids = F.explode(F.sequence(F.lit(1), F.lit(spec.item_count).cast("bigint")))
    return headers.withColumn("item_id", item_ids).withColumns(
        {
            "purchase_line_id": random_guid(spec.seed, "line", *_LINE_KEY),
            "quantity": random_amount(
                spec.quantities, spec.seed, "quantity", *_LINE_KEY
            ).cast(QUANTITY),
            "cost": random_amount(spec.costs, spec.seed, "cost", *_LINE_KEY).cast(COST),
        }
    )


def generate_counts(headers: DataFrame, spec: SeedSpec) -> DataFrame:
    """Generate an opening count (the first purchase) and a closing count per unit and item."""
    first_purchases = generate_purchases(
        headers.filter(F.col("business_date") < spec.start), spec
    )
    opening_counts = first_purchases.withColumn("business_date", F.lit(spec.start))
    closing_counts = first_purchases.withColumns(
        {
            "business_date": F.lit(spec.end),
            "quantity": F.lit(spec.closing_quantity).cast(QUANTITY),
            "cost": F.lit(0).cast(COST),
        }
    )
    return opening_counts.unionByName(closing_counts).select(*INVENTORY.columns)


def generate_ledger(units: DataFrame, spec: SeedSpec) -> Ledger:
    """Generate a ledger for ``units``, which must be distinct."""
    headers = generate_headers(units, spec)
    # Each header explodes into many lines. By default, Spark would size tasks by the headers.
    num_partitions = headers.count() * spec.item_count // LINES_PER_TASK
    parallelism = units.sparkSession.sparkContext.defaultParallelism
    partitioned_headers = headers.repartition(
        max(num_partitions, parallelism), *_DOCUMENT_KEY
    )
    lines = generate_purchases(partitioned_headers, spec).select(*PURCHASE_LINE.columns)
    return Ledger(headers, lines, generate_counts(partitioned_headers, spec))


def generate_worklist(spark: SparkSession, spec: SeedSpec) -> DataFrame:
    """Generate one row per item ID."""
    return spark.range(1, spec.item_count + 1).toDF("item_id")


def randomize_order(items: DataFrame, seed: int) -> DataFrame:
    """Return the items in random order so that load tests cannot benefit from sorted input."""
    return items.orderBy(seeded_hash(seed, "worklist", "item_id"))
