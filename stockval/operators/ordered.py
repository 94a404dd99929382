"""Skew-tolerant running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which becomes a straggler when one group holds a large
share of the table. This module range-partitions skewed groups into consecutive *slices*. Each slice
is windowed independently, then merged with a one-row summary of each preceding slice. A slice
boundary (a *cut*) can fall between any two rows, whether a group spans years or a single document.

The rows of sliced groups are materialized once and reused by all later steps. The input is read
twice regardless of the number of scans: once to materialize them, and once for the unsliced groups.

Boundaries come from a small random sample. They only affect where rows are processed: no rows are
dropped, and the result is the same for any boundaries.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stockval.operators.ids import encode_ids, decode_ids
from stockval.operators.rows import union_all
from stockval.sources.scratch import materialize, materialize_all

# Session config that overrides the rows per slice. The default depends on input and cluster size.
SLICE_ROWS_SETTING = "spark.stockval.sliceRows"
MIN_SLICE_ROWS = 4_000
MAX_SLICE_ROWS = 500_000
# Slices are hash-partitioned across tasks, so many are needed per core to balance the load.
SLICES_PER_CORE = 24

# A valuation sorts its rows several times within one task, so a task that Spark sizes by compressed
# shuffle bytes would need gigabytes of memory. Large inputs are partitioned by row count instead.
ROWS_PER_TASK = 250_000

# Slicing requires extra passes, which are not worthwhile for a group with only a few slices.
MIN_SLICES_PER_GROUP = 8

# Bounds this module's broadcasts: the samples, one boundary and one summary row per slice. Only
# large groups count toward the limit; the slice size grows if they would exceed it.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 4

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Measure(ABC):
    """An aggregate of the SQL expression ``value`` that can be computed slice by slice."""

    template: str
    frame: tuple[int, int]

    def __init__(self, value: str) -> None:
        self.value = value

    def within_slice(self, rows: WindowSpec) -> Column:
        return F.expr(self.template.format(self.value)).over(
            rows.rowsBetween(*self.frame)
        )

    def summary(self, sort_key: str, descending: bool) -> Column:
        """Aggregate an entire slice without assuming that its rows are sorted."""
        return F.expr(self.template.format(self.value))

    def carried(self, summary_column: str, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""
        frame = _UNBOUNDED_FRAME if self.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
        return F.expr(self.template.format(summary_column)).over(
            slice_window.rowsBetween(*frame)
        )

    @abstractmethod
    def merge(self, carry: str, local: str) -> str:
        """Build SQL merging the slice-local value with ``carry`` (null if nothing carries over)."""


class RunningSum(Measure):
    """The sum up to and including the current row, treating nulls as 0."""

    template, frame = "sum(coalesce({}, 0))", _RUNNING_FRAME

    def merge(self, carry: str, local: str) -> str:
        return f"coalesce({carry} + {local}, {local})"


class PrecedingMax(Measure):
    """The maximum over all rows before the current row."""

    template, frame = "max({})", _PRECEDING_FRAME

    def merge(self, carry: str, local: str) -> str:
        return f"greatest({carry}, {local})"


class LastNonNull(Measure):
    """The last non-null value up to and including the current row."""

    template, frame = "last({}, true)", _RUNNING_FRAME

    def summary(self, sort_key: str, descending: bool) -> Column:
        agg_func = "min_by" if descending else "max_by"
        return F.expr(
            f"{agg_func}({self.value}, IF(({self.value}) IS NULL, NULL, {sort_key}))"
        )

    def merge(self, carry: str, local: str) -> str:
        return f"coalesce({local}, {carry})"


class GroupSum(Measure):
    """The sum over the entire group, repeated on every row."""

    template, frame = "sum({})", _UNBOUNDED_FRAME

    def merge(self, carry: str, local: str) -> str:
        return f"coalesce({carry}, {local})"


class GroupMin(Measure):
    """The minimum over the entire group, repeated on every row."""

    template, frame = "min({})", _UNBOUNDED_FRAME

    def merge(self, carry: str, local: str) -> str:
        return f"least({carry}, {local})"


def _target_rows_per_slice(spark: SparkSession, total_rows: int) -> float:
    """Return the target slice size for an input of ``total_rows`` rows."""
    override = spark.conf.get(SLICE_ROWS_SETTING, None)
    balanced_size = total_rows / (
        SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        int(override)
        if override
        else min(max(balanced_size, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered, without ties, by ``order`` (nulls lowest).

    ``cuts`` has one row per sliced group: its keys and its ascending boundaries, ``_cuts``. They
    are collected to the driver so that they stay the same across uses and task retries.
    ``all_sliced`` is set by ``apart`` when processing the rows of those groups.
    ``total`` is the row count computed by ``cut_for``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.Table | None = None
    all_sliced: bool = False
    total: int = 0

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify an unsliced group or a slice in a scan within ``apart``."""
        return (*self.keys, "_slice") if self.all_sliced else self.keys

    @property
    def most_cuts(self) -> int:
        return (
            0
            if self.cuts is None
            else max(len(boundaries) for boundaries in self.cuts["_cuts"])
        )

    def could_need_cuts(self, rows: DataFrame) -> bool:
        """Check if a group may be too large for one task, using the keys present in ``rows``."""
        total_rows, max_group_rows = self._sizes(rows)
        return max_group_rows >= MIN_SLICES_PER_GROUP * _target_rows_per_slice(
            rows.sparkSession, total_rows
        )

    def cut_for(
        self, rows: DataFrame, enrich: Callable[[DataFrame], DataFrame] | None = None
    ) -> OrderedGroups:
        """Compute slice boundaries for every group in ``rows`` that is too large for one task.

        If ``rows`` lacks key or order columns, ``enrich`` joins them onto the sample, which is
        far cheaper than sampling the result of a large join.
        """
        total_rows, max_group_rows = self._sizes(rows)
        slice_rows = _target_rows_per_slice(rows.sparkSession, total_rows)
        if max_group_rows < MIN_SLICES_PER_GROUP * slice_rows:
            return replace(self, total=total_rows)

        step = int(min(SAMPLES_PER_SLICE, slice_rows))
        sample = rows.sample(fraction=step / slice_rows, seed=0)
        within_slice_limit = total_rows <= MAX_SLICES * slice_rows
        # The sample size is random, so enforce a hard cap of twice the largest expected size.
        max_samples = 2 * step * MAX_SLICES
        if enrich:
            sample = enrich(
                F.broadcast(sample.limit(max_samples)) if within_slice_limit else sample
            )
        sample = sample.withColumn(
            "_draws", F.count("*").over(Window.partitionBy(*self.keys))
        )
        sample = sample.filter(F.col("_draws") >= MIN_SLICES_PER_GROUP * step)
        if not within_slice_limit:
            sample = sample.sample(
                fraction=max_samples / max(max_samples, 2 * sample.count()), seed=1
            )
        boundaries_sql = (
            f"transform(sequence({step}, size(drawn) - 1, {step}), i -> drawn[i])"
        )
        boundaries = (
            sample.limit(max_samples)
            .groupBy(*self.keys)
            .agg(F.expr(f"sort_array(collect_list({self._position})) AS drawn"))
            .filter(f"size(drawn) > {step}")
            .selectExpr(*self.keys, f"{boundaries_sql} AS _cuts")
        )
        return replace(self._with_cuts(boundaries), total=total_rows)

    def limited_to(self, group_keys: DataFrame) -> OrderedGroups:
        """Restrict the existing slice boundaries to the groups present in ``group_keys``."""
        groups = replace(self, total=0)
        if self.cuts is None:
            return groups
        return groups._with_cuts(
            self._join_cuts(group_keys.select(*self.keys).distinct(), "inner")
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Within ``apart``, repartition before the first scan, encoding IDs for the shuffle."""
        if self.cuts is not None:
            return rows
        spark = rows.sparkSession
        num_partitions = math.ceil(self.total / ROWS_PER_TASK)
        if num_partitions <= spark.sparkContext.defaultParallelism:
            return decode_ids(encode_ids(rows).repartition(*self.keys))
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return decode_ids(encode_ids(rows).repartition(num_partitions, *self.keys))

    def scan(
        self, rows: DataFrame, *, descending: bool = False, **measures: Measure
    ) -> DataFrame:
        """Add one column per measure. Wrap multiple scans of the same rows in one ``apart``."""
        if self.cuts is not None and not self.all_sliced:
            return self.apart(
                lambda groups, df: groups.scan(df, descending=descending, **measures),
                rows,
            )

        direction = F.desc if descending else F.asc
        window = Window.partitionBy(*self.partition).orderBy(
            *map(direction, self.order)
        )
        local_columns = {
            name: measure.within_slice(window) for name, measure in measures.items()
        }
        if self.cuts is None:
            return rows.withColumns(local_columns)

        if "_slice" not in rows.columns:
            rows = self._with_slice(rows)
        carry_values = materialize(self._carried(rows, measures, descending))
        merged_columns = {
            name: F.expr(m.merge(f"_carried.{name}", name))
            for name, m in measures.items()
        }
        return (
            rows.withColumns(local_columns)
            .join(F.broadcast(carry_values), list(self.partition), "left")
            .withColumns(merged_columns)
            .drop("_carried")
        )

    def apart(self, operator: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Run ``operator(groups, *dfs)`` separately on unsliced and materialized sliced groups.

        Unsliced groups keep the partitioning of their first scan throughout the operator. Only the
        rows of sliced groups are shuffled again. The two results are unioned.
        """
        if self.cuts is None or self.all_sliced:
            return operator(self, *dfs)
        unsliced_dfs = (self._join_cuts(df, "left_anti") for df in dfs)
        sliced_dfs = (self._join_cuts(self._near_cuts(df), "left_semi") for df in dfs)
        materialized_dfs = materialize_all(dict(enumerate(sliced_dfs))).values()
        return union_all(
            [
                operator(replace(self, cuts=None), *unsliced_dfs),
                operator(replace(self, all_sliced=True), *materialized_dfs),
            ]
        )

    def share(
        self, rows: DataFrame, condition: str, *, later_too: bool = True
    ) -> DataFrame:
        """Within ``apart``, replicate the scanned rows matching ``condition`` to other slices."""
        if not self.all_sliced:
            return rows
        last_slice = "size(_cuts)" if later_too else "_slice"
        slice_ids = F.expr(
            f"explode(IF({condition}, sequence(0, {last_slice}), array(_slice)))"
        )
        return (
            self._join_cuts(rows, "left").withColumn("_slice", slice_ids).drop("_cuts")
        )

    def _sizes(self, rows: DataFrame) -> tuple[int, int]:
        group_sizes = rows.groupBy(
            *(key for key in self.keys if key in rows.columns)
        ).count()
        return group_sizes.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()

    def _with_cuts(self, boundaries: DataFrame) -> OrderedGroups:
        boundary_table = boundaries.toArrow()
        return replace(self, cuts=boundary_table if boundary_table.num_rows else None)

    @property
    def _position(self) -> str:
        return f"struct({', '.join(self.order)})"

    def _join_cuts(self, rows: DataFrame, how: str) -> DataFrame:
        boundaries = rows.sparkSession.createDataFrame(self.cuts)
        return rows.join(F.broadcast(boundaries), list(self.keys), how)

    def _near_cuts(self, rows: DataFrame) -> DataFrame:
        """Prefilter to a superset of the sliced groups' rows, enabling predicate pushdown."""
        for key in self.keys:
            rows = rows.filter(F.col(key).isin(self.cuts[key].unique().to_pylist()))
        return rows

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search over its group's boundaries (0 if none)."""
        rows = self._join_cuts(rows, "left").withColumn("_slice", F.lit(0))
        # Spark's optimizer inlines these projections, so minimize references to _slice in each.
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = (
                f"try_element_at(_cuts, _slice + {2**bit}) <= {self._position}"
            )
            rows = rows.withColumn(
                "_slice", F.expr(f"_slice + IF({reached_boundary}, {2**bit}, 0)")
            )
        return rows.drop("_cuts")

    def _carried(
        self, rows: DataFrame, measures: Mapping[str, Measure], descending: bool
    ) -> DataFrame:
        """Return one row per slice with the values carried over from its group's other slices."""
        direction = F.desc if descending else F.asc
        slice_window = Window.partitionBy(*self.keys).orderBy(direction("_slice"))
        summaries = [
            m.summary(self._position, descending).alias(n) for n, m in measures.items()
        ]
        carry_columns = [
            m.carried(name, slice_window).alias(name) for name, m in measures.items()
        ]
        return (
            rows.groupBy(*self.partition)
            .agg(*summaries)
            .select(*self.partition, F.struct(*carry_columns).alias("_carried"))
        )


def rank_overall(
    rows: DataFrame, score: str, tie_breakers: Sequence[str], **measures: Measure
) -> DataFrame:
    """Compute measures over the entire table by descending ``score``, slicing it as needed.

    Rows with a null score are scanned separately. The input is read several times, so it should be
    cheap to read.
    """
    keyed_df = rows.selectExpr(
        "*", f"{score} IS NULL AS _unscored", f"-{score} AS _highest_first"
    )
    groups = OrderedGroups(("_unscored",), ("_highest_first", *tie_breakers)).cut_for(
        keyed_df
    )
    return groups.scan(keyed_df, **measures).select(*rows.columns, *measures)
