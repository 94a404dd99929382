"""Helpers for passing DataFrames to vectorised code in batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from stockval.llm import ragged

BLOCK_BYTES = 2**20

BatchFunction = Callable[[pa.Array], Mapping[str, object]]


def column(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def select_documents(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and cleaned ``text``, dropping rows with a null id."""
    return documents.where(column(id_column).isNotNull()).select(
        column(id_column).cast("long").alias("doc_id"),
        clean_text(text_column).alias("text"),
    )


def pack_columns(df: DataFrame, *top_level: str, **derived: Column) -> DataFrame:
    """Select the ``top_level`` and ``derived`` columns and pack the rest into a struct.

    Nesting the remaining columns under ``others`` avoids name collisions.
    """
    packed_fields = (
        column(c).alias(f"c{i}") for i, c in enumerate(df.columns) if c not in top_level
    )
    # Parquet cannot store a struct without fields.
    others = F.struct(F.lit(True).alias("present"), *packed_fields)
    aliased_columns = (
        value.alias(name) for name, value in {**derived, "others": others}.items()
    )
    return df.select(*map(column, top_level), *aliased_columns)


def unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Restore the columns packed by ``pack_columns(original_df)``.

    ``extra_columns`` are appended and replace any original columns with the same name.
    """
    packed_names = packed_df.schema["others"].dataType.names
    columns = (
        (F.col(f"others.c{i}") if f"c{i}" in packed_names else column(name)).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in extra_columns
    )
    return packed_df.select(*columns, *extra_columns)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``block_bytes`` each, to limit memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = ragged.find_run_offsets(
        ragged.lengths_to_offsets(sizes)[:-1] // block_bytes
    )
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def compute_text_columns(
    text: Column, schema: str, batch_func: BatchFunction, block_bytes: int = BLOCK_BYTES
) -> dict[str, Column]:
    """Compute the columns in ``schema`` by applying ``batch_func`` to each block of texts."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def to_struct_array(columns: Mapping[str, object]) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @F.arrow_udf(result_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(batch_func(texts[block]))
            for block in iter_block_slices(texts, block_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    result = apply_to_blocks(text)
    return {name: result[name] for name in result_type.names}


def make_row_udf(
    func: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Wrap a row-at-a-time Python function in a UDF that transfers data in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        rows = ((value.as_py() for value in row) for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return apply_to_rows


def choose_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total_size``.

    The result is at least the shuffle partition count, to keep the cluster fully utilised.
    """
    return max(
        math.ceil(total_size / group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
