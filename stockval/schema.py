"""Table schemas and column types. The library never relies on schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUANTITY = DecimalType(12, 2)
COST = DecimalType(8, 2)

# A history is all purchases and inventory counts for one item and unit. item_id comes first
# because Spark sorts fastest when the leading column has high cardinality.
HISTORY_KEY = ("item_id", "unit_id")
# Sort purchases oldest first. The IDs are deterministic tie-breakers for same-day purchases.
LAYER_ORDER = ("business_date", "purchase_header_id", "purchase_line_id")
# Purchase columns included in results.
LAYER_COLUMNS = (
    "purchase_line_id",
    "unit_id",
    "item_id",
    "business_date",
    "quantity",
    "cost",
)
# Key of an inventory count or request in valuation results.
COUNT_KEY = ("unit_id", "count_date", "item_id")

GUID_COLUMNS = ("purchase_line_id", "purchase_header_id")
LEDGER_TYPES: Mapping[str, DataType] = {
    "purchase_line_id": StringType(),
    "purchase_header_id": StringType(),
    "unit_id": LongType(),
    "business_date": DateType(),
    "item_id": LongType(),
    "quantity": QUANTITY,
    "cost": COST,
}
DELIVERY_TYPES: Mapping[str, DataType] = {
    "feed_id": LongType(),
    "batch_id": LongType(),
    "received_at": TimestampType(),
}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key (empty if it has none)."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Feed(Table):
    """Raw input for ``target``, whose columns arrive as unvalidated strings except integer IDs."""

    target: Table


def _build_struct(types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _define_table(name: str, columns: Iterable[str], key: Iterable[str] = ()) -> Table:
    return Table(
        name,
        _build_struct({column: LEDGER_TYPES[column] for column in columns}),
        tuple(key),
    )


def _define_feed(name: str, target: Table) -> Feed:
    fields = {
        field.name: LongType() if field.dataType == LongType() else StringType()
        for field in target.schema
    }
    return Feed(name, _build_struct({**DELIVERY_TYPES, **fields}), ("feed_id",), target)


PURCHASE_HEADER = _define_table(
    "purchase_header",
    ["purchase_header_id", "unit_id", "business_date"],
    key=["purchase_header_id"],
)
PURCHASE_LINE = _define_table(
    "purchase_line",
    ["purchase_line_id", "purchase_header_id", "item_id", "quantity", "cost"],
    key=["purchase_line_id"],
)
# Lines no longer needed by current valuations. A line is either active or archived, never both.
# The header's unit and date are denormalized here to avoid joining to the header again.
LINE_ARCHIVE = _define_table(
    "purchase_line_archive",
    [*PURCHASE_LINE.columns, "unit_id", "business_date"],
    key=PURCHASE_LINE.key,
)
INVENTORY = _define_table(
    "inventory",
    ["unit_id", "business_date", "item_id", "quantity", "cost"],
    key=["unit_id", "business_date", "item_id"],
)
COST_WORKLIST = _define_table("cost_worklist", ["item_id"])
WORKLIST_FEED = _define_table("worklist_feed", ["item_id"])
VALUATION_REQUEST = Table(
    "valuation_request",
    _build_struct(
        {"unit_id": LongType(), "count_date": DateType(), "item_id": LongType()}
    ),
    key=(),
)

HEADER_FEED = _define_feed("header_feed", PURCHASE_HEADER)
LINE_FEED = _define_feed("line_feed", PURCHASE_LINE)
COUNT_FEED = _define_feed("count_feed", INVENTORY)

LEDGER_TABLES = (PURCHASE_HEADER, PURCHASE_LINE, INVENTORY)
STORED_TABLES = (*LEDGER_TABLES, COST_WORKLIST)
FEEDS = (HEADER_FEED, LINE_FEED, COUNT_FEED)
