"""Decimal arithmetic that rounds exactly once, half away from zero.

Spark silently rounds a product or quotient whose precision would exceed 38 digits, and a later
cast then rounds it again. The casts here choose operand types that avoid this double rounding.
Operands are columns or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cast(operand: Column | str, decimal_type: str) -> Column:
    if isinstance(operand, str):
        return F.expr(f"CAST({operand} AS {decimal_type})")
    return operand.cast(decimal_type)


def as_quantity(quantity: Column | str) -> Column:
    """Cast a computed quantity to its output type."""
    return _cast(quantity, "decimal(38,2)")


def as_value(value: Column | str) -> Column:
    """Cast quantity times ledger cost, or a sum of such products, to an exact scale-4 decimal."""
    return _cast(value, "decimal(38,4)")


def unit_cost(value: Column | str, quantity: Column | str) -> Column:
    """Return ``value / quantity`` as ``decimal(38,6)``, or null if the quantity is zero."""
    return F.try_divide(_cast(value, "decimal(38,8)"), as_quantity(quantity))


def exact_value(quantity: Column | str, price: Column | str) -> Column:
    """Return ``quantity * price`` unrounded at scale 8, for a scale-6 price below 10**18."""
    return _cast(quantity, "decimal(13,2)") * _cast(price, "decimal(24,6)")


def money_value(quantity: Column | str, price: Column | str) -> Column:
    """Return ``quantity * price`` rounded to two decimal places."""
    return exact_value(quantity, price).cast("decimal(38,2)")


def as_ledger_cost(price: Column) -> Column:
    """Cast a computed price to the ledger cost type, with 0 as a placeholder on null or overflow."""
    return F.coalesce(price.try_cast("decimal(8,2)"), _cast("0", "decimal(8,2)"))
