"""Deterministic random values. Each is a hash of the row key, so unlike ``rand`` and ``uuid``
it is stable across task retries and independent of partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ValueRange:
    """A range of integers or two-decimal values from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    whole: bool

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"the range from {self.low} to {self.high} is empty")

    def __str__(self) -> str:
        return f"{self.low}:{self.high}:{'whole' if self.whole else 'cents'}"

    @classmethod
    def parse(cls, text: str) -> ValueRange:
        """Parse ``LOW:HIGH:whole`` or ``LOW:HIGH:cents``."""
        low, high, precision = text.split(":")
        if precision not in ("whole", "cents"):
            raise ValueError(f"the precision must be whole or cents, not {precision}")
        return cls(int(low), int(high), whole=precision == "whole")


def seeded_hash(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a 64-bit hash of ``key_columns``, independent for each seed and salt."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_columns)


def random_amount(
    value_range: ValueRange, seed: int, salt: str, *key_columns: str
) -> Column:
    """Return a decimal sampled uniformly from ``value_range``."""
    scale_factor = 1 if value_range.whole else 100
    num_values = (value_range.high - value_range.low) * scale_factor + 1
    offset = F.pmod(seeded_hash(seed, salt, *key_columns), F.lit(num_values))
    return (
        offset.cast("decimal(14,0)") * F.expr("1.00" if value_range.whole else "0.01")
        + value_range.low
    )


def random_guid(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a lowercase GUID derived from ``key_columns``."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *key_columns))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
