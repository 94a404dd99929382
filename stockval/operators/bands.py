"""Binned range join that matches purchases to inventory counts without a cross join.

Each purchase covers an interval on its history's cumulative quantity axis, and each count covers a
point or an interval on the same axis. The axis is binned into bands, and a purchase is joined only
to the counts that overlap one of its bands. Each slice of a long history has separate bands over
the range that it covers, and gets a copy of the counts that follow it.

A few outlier quantities must not skew all other rows into one band, so the band width is based on
the *typical* quantity (the square of the mean square root) and band indexes wrap around. A history
of n purchases has at most 4 sqrt(n) bands. Regardless of its quantities, it explodes to at most
6 n rows, and usually little more than n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.operators.ordered import OrderedGroups

# Limits the fan-out of a single row, regardless of history length.
MAX_BANDS = 65_536

# Statistics that determine the band count and width for a history or slice.
_EXTENT_AGGREGATES = {
    "_root_sum": "sum(sqrt(abs(double(quantity))))",
    "_purchases": "count(quantity)",
    "_lowest": "min(IF(is_count, NULL, _start))",
    "_highest": "max(IF(is_count, NULL, _end))",
}

_BAND_COUNT_SQL = (
    f"int(greatest(1, least(_purchases / 4, 4 * sqrt(_purchases), {MAX_BANDS})))"
)
# When returns offset purchases, the covered range is shorter than the quantities suggest.
_RANGE_LENGTH_SQL = (
    "least(try_divide(_root_sum * _root_sum, _purchases), _highest - _lowest)"
)
_BAND_WIDTH_SQL = f"greatest({_RANGE_LENGTH_SQL} / {_BAND_COUNT_SQL}, 0.01D)"


def _unwrapped_band_sql(position: str) -> str:
    # Floating point is safe here because the mapping only needs to be monotonic.
    return f"floor(double({position}) / _width)"


def band_index_sql(position: str) -> str:
    """Return SQL for the band index of ``position``, for use on ``range_join_by_band`` output."""
    return f"pmod({_unwrapped_band_sql(position)}, _bands)"


def range_join_by_band(
    histories: OrderedGroups, timeline: DataFrame, *, start: str, end: str, mark: str
) -> DataFrame:
    """Return one row per purchase, count and shared band of a scanned timeline.

    ``start`` and ``end`` are SQL for a row's lower and upper bounds, and ``mark`` is SQL for the
    struct of count fields to attach to matching purchases. Adds the columns ``band`` and ``mark``.
    Sharing a band guarantees neither that the intervals overlap nor that the purchase came first,
    so callers must apply the exact join condition.
    """
    timeline = timeline.selectExpr(
        "*", f"double({start}) AS _start", f"double({end}) AS _end"
    )
    partition_window = Window.partitionBy(*histories.partition)
    first_band = _unwrapped_band_sql("greatest(_start, _lowest)")
    last_band = _unwrapped_band_sql("least(_end, _highest)")
    covered_bands = f"sequence(_first, least({last_band}, _first + _bands - 1))"
    # A band typically holds one or two counts, and at most one per day of its history.
    count_structs = F.expr(f"collect_list(IF(is_count, {mark}, NULL))")
    # Sort counts first so that a purchase's window frame holds them all and a count's frame is empty.
    band_window = Window.partitionBy(*histories.partition, "band")
    counts_first_window = band_window.orderBy(F.expr("int(NOT is_count)"))
    return (
        histories.share(timeline, "is_count", later_too=False)
        .withColumns(
            {
                name: F.expr(expr).over(partition_window)
                for name, expr in _EXTENT_AGGREGATES.items()
            }
        )
        .filter("_start <= _highest AND _end >= _lowest")
        .selectExpr("*", f"{_BAND_COUNT_SQL} AS _bands", f"{_BAND_WIDTH_SQL} AS _width")
        .selectExpr("*", f"{first_band} AS _first")
        .selectExpr("*", f"explode({covered_bands}) AS _unwrapped")
        .selectExpr("*", "pmod(_unwrapped, _bands) AS band")
        .withColumn(
            "_marks",
            count_structs.over(
                counts_first_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr("*", "explode(_marks) AS mark")
    )
