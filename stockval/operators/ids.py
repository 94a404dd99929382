"""Encode header and line IDs as binary to reduce shuffle size.

GUIDs make up most of a purchase row, and shuffle compression cannot shrink them as strings. An
encoded lowercase GUID takes 16 bytes instead of 36. Any other string is stored in full, so the
encoding is lossless. It preserves equality but not ordering; decode IDs before sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.functions.parsing import GUID_PATTERN
from stockval.schema import GUID_COLUMNS

_LOWER_CASE_GUID = GUID_PATTERN.replace("A-F", "")
_GUID_BYTES = 16
# Start position (1-based) and length in bytes of each hyphen-separated GUID segment.
_GUID_SEGMENTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# Number of bytes prepended to other strings so that they are always longer than an encoded GUID.
_PADDING = _GUID_BYTES + 1


def encode_ids(df: DataFrame, id_columns: Collection[str] = GUID_COLUMNS) -> DataFrame:
    """Encode any string ``id_columns`` present in ``df`` as binary."""

    def build_encode_sql(name: str) -> str:
        is_guid = rf"{name} RLIKE r'\A{_LOWER_CASE_GUID}\z'"
        padded = f"concat(X'{'00' * _PADDING}', binary({name}))"
        return f"IF({is_guid}, unhex(replace({name}, '-')), {padded})"

    return _convert_id_columns(df, id_columns, "string", build_encode_sql)


def decode_ids(df: DataFrame, id_columns: Collection[str] = GUID_COLUMNS) -> DataFrame:
    """Decode the binary IDs produced by ``encode_ids`` back to strings."""

    def build_decode_sql(name: str) -> str:
        segments = ", ".join(
            f"hex(substr({name}, {start}, {length}))"
            for start, length in _GUID_SEGMENTS
        )
        unpadded = f"string(substr({name}, {_PADDING + 1}))"
        return f"IF(length({name}) = {_GUID_BYTES}, lower(concat_ws('-', {segments})), {unpadded})"

    return _convert_id_columns(df, id_columns, "binary", build_decode_sql)


def _convert_id_columns(
    df: DataFrame,
    id_columns: Collection[str],
    from_type: str,
    build_sql: Callable[[str], str],
) -> DataFrame:
    names = [
        name for name, dtype in df.dtypes if name in id_columns and dtype == from_type
    ]
    return (
        df.withColumns({name: F.expr(build_sql(name)) for name in names})
        if names
        else df
    )
