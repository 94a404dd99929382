"""Aggregate the cost layers that cross each count's level, without joining layers to counts.

A layer crosses all levels between the cumulative quantities before and after it. Without returns
that is about one level per layer. When returns offset purchases, every layer may cross every level,
so the layers are pre-aggregated with a sweep line:

1. Both endpoints of each layer are sorted together with the history's levels and assigned *ranks*.
   The lower endpoint adds the layer's measures and the upper endpoint subtracts them.
2. Endpoints are summed by rank and count period. A running sum over the ranks then gives the
   contribution of the period's layers to each level.

A history of n lines and c counts produces 2 n rows and at most 2 c (c + 1) sums. Since it has at
most one count per day, group sizes after the first step are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.operators.ordered import OrderedGroups

# The earliest date that compares to every count date as the layer's date does; null before the first count.
_PERIOD_SQL = "date_add(last_count_date, int(business_date > last_count_date))"
_POSITION_SQL = """CASE side WHEN 0 THEN level
    WHEN 1 THEN least(bought_before, bought_quantity)
    ELSE greatest(bought_before, bought_quantity) END"""
_MARK_FIELDS = ("count_date", "level", "last_count_date")
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)


def sum_crossing_layers(
    histories: OrderedGroups,
    timeline: DataFrame,
    measures: Mapping[str, str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Sum the SQL ``measures`` over the crossing layers, per count and earlier ``period``.

    ``timeline`` is a cumulative timeline. Output rows identify their count by ``count_date``,
    ``level`` and ``last_count_date``. Each count also has one dedicated row with its
    ``count_columns`` in the struct ``own``, which is null on all other rows.
    """
    keys = histories.keys
    deltas = (
        _rank_layer_endpoints(histories, timeline, measures, count_columns)
        .groupBy(*keys, "period", "rank", "own")
        .agg(
            *(
                F.expr(f"sum(IF(side > 0, {name}, -{name})) AS {name}")
                for name in measures
            )
        )
    )
    rank_window = Window.partitionBy(*keys, "period", F.isnull("own")).orderBy("rank")
    running_sums = {
        name: F.sum(name).over(rank_window.rowsBetween(*_RUNNING_FRAME))
        for name in measures
    }
    ranks = "IF(own IS NULL, sequence(rank + 1, next_rank), array(rank))"
    rank_ranges = deltas.withColumns(
        {**running_sums, "next_rank": F.lead("rank").over(rank_window)}
    )
    level_totals = rank_ranges.selectExpr(
        *keys, "period", "own", *measures, f"explode({ranks}) AS rank"
    )
    level_window = Window.partitionBy(*keys, "rank")
    count_fields = {
        name: F.max(f"own.{name}").over(level_window) for name in _MARK_FIELDS
    }
    return level_totals.withColumns(count_fields).filter(
        "period IS NULL OR period < count_date"
    )


def _rank_layer_endpoints(
    histories: OrderedGroups,
    timeline: DataFrame,
    measures: Mapping[str, str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Assign a ``rank`` to counts by level, and to layer endpoints by the number of levels below them."""
    count_fields = ", ".join(dict.fromkeys([*_MARK_FIELDS, *count_columns]))
    endpoints = (
        timeline.filter("is_count OR quantity != 0")
        .selectExpr("*", "explode(IF(is_count, array(0), array(1, -1))) AS side")
        .selectExpr(
            *histories.partition,
            "side",
            "count_date",
            f"{_POSITION_SQL} AS position",
            f"IF(is_count, NULL, {_PERIOD_SQL}) AS period",
            f"IF(is_count, struct({count_fields}), NULL) AS own",
            *(f"{expr} AS {name}" for name, expr in measures.items()),
        )
    )
    # Layers have a null count date, so they sort before counts at the same position.
    position_window = Window.partitionBy(*histories.partition).orderBy(
        "position", "count_date"
    )
    rank = F.count("count_date").over(position_window.rowsBetween(*_RUNNING_FRAME))
    return histories.share(endpoints, "side = 0").withColumn("rank", rank)
