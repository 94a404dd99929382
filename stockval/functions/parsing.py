"""Strict parsers for the string fields of a feed. Each returns null for invalid input.

Spark's built-in casts are too lenient for a ledger: they accept exponents, tabs, partial dates and
non-ASCII digits. Each field must therefore fully match its pattern after spaces are trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField

GUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]+([.][0-9]+)?"


def _matches(column: str, pattern: str) -> str:
    return rf"trim({column}) RLIKE r'\A{pattern}\z'"


def _parse(column: str, pattern: str, data_type: DataType) -> Column:
    cast_expr = f"try_cast(trim({column}) AS {data_type.simpleString()})"
    return F.expr(f"CASE WHEN {_matches(column, pattern)} THEN {cast_expr} END")


def parse_guid(column: str) -> Column:
    """Parse an 8-4-4-4-12 hex GUID and normalize it to lowercase, as stored in the ledger."""
    return F.lower(_parse(column, GUID_PATTERN, StringType()))


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _parse(column, DATE_PATTERN, DateType())


def parse_amount(column: str, data_type: DecimalType) -> Column:
    """Parse a plain decimal number that fits ``data_type`` after rounding half away from zero."""
    return _parse(column, AMOUNT_PATTERN, data_type)


def is_amount(column: str) -> Column:
    """Check whether the string is a plain decimal number of any size."""
    return F.expr(_matches(column, AMOUNT_PATTERN))


def parse_field(field: StructField) -> Column:
    """Parse the feed column with the same name as a ledger field into that field's type."""
    if isinstance(field.dataType, DecimalType):
        return parse_amount(field.name, field.dataType)
    if isinstance(field.dataType, DateType):
        return parse_date(field.name)
    if isinstance(field.dataType, StringType):
        return parse_guid(field.name)
    return F.col(field.name)
