"""Repair the turn structure of chat transcripts with a minimum-cost edit sequence.

A valid conversation is either empty or an optional system turn followed by one or more
user/assistant exchanges. The input rows and the states of this grammar form a lattice whose arcs
are the edits Keep, Rerole, Delete and Insert. The auction algorithm (see ``auction``) finds the
shortest path through the lattice.

Spark sorts the rows, detects faults and applies the edits; the solver only receives a role code and
a fault code per row, never the text. Long conversations are split into parts that are repaired in
parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stockval.llm.auction import (
    LAYER_TYPE,
    Arc,
    Layer,
    find_shortest_path,
    find_shortest_paths,
    collapse_layers,
)
from stockval.llm.frames import column, make_row_udf, clean_text
from stockval.operators.rows import prepare_skewed_lookup, broadcast_if_small
from stockval.sources.scratch import leaves_only_result, materialize

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_STATES = _START, _PROMPTED, _ASKED, _ANSWERED, _CLOSED = range(5)
_BLANK, _DUPLICATE, _TRUNCATED, _SOUND = _FAULTS = "bdt-"
_ROLE_CODES = "sua?"
_WHITESPACE = r"\x20\x09-\x0D"
# Range partitioning collects a sample of the sort keys, so break turn/role ties with a short key.
_TEXT_KEY = "named_struct('opening', left(text, 40), 'hash', xxhash64(text))"
_SORT_COLUMNS = ("turn", "role", "text_key")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. ``truncated`` is an extra penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit must cost at least 1, and a truncated row at least 0"
            )


def repair_conversations(
    conversations: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    part_rows: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return the repaired ``turns`` per ``conv_id``, in parts of up to ``part_rows`` input rows.

    Rows are sorted by turn, nulls first. Ties are broken by role, the first 40 characters of the
    text, then the text hash. Roles are matched on their first letter. Each row is assigned the
    first fault that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows
    are always deleted. ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role
    transitions. ``audit`` is the minimum-cost edit sequence, one initial per edit; among sequences
    of equal ``cost``, the lexicographically smallest is chosen. Summing a metric over all ``parts``
    of a conversation (indexed by ``part``) gives a total that does not depend on ``part_rows``.

    Each element of ``turns`` has a ``turn`` number (null if inserted), ``role``, ``text`` and
    ``edit``. Null roles and texts are treated as empty strings. Texts are processed in full, and
    each part's texts must fit in memory. Rows with a null id are dropped, empty input yields empty
    output, and other columns are ignored.
    """
    if part_rows < 2:
        raise ValueError("a part must hold at least two rows")
    grammar = _Grammar(costs)
    rows = conversations.where(column(id_column).isNotNull()).select(
        column(id_column).alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        clean_text(role_column).alias("role"),
        clean_text(text_column).alias("text"),
    )
    rows = rows.withColumn("text_key", F.expr(_TEXT_KEY))
    long_conv_ids = (
        rows.groupBy("conv_id").count().where(F.col("count") > part_rows).drop("count")
    )
    long_conv_ids = broadcast_if_small(materialize(long_conv_ids))
    parts = _group_short_conversations(rows.join(long_conv_ids, "conv_id", "left_anti"))
    if not long_conv_ids.isEmpty():
        split_parts = _split_into_parts(
            rows.join(long_conv_ids, "conv_id", "left_semi"), part_rows
        )
        parts = parts.unionByName(
            split_parts.join(
                _resolve_part_boundaries(split_parts, grammar, part_rows),
                ["conv_id", "part"],
            )
        )
    return _repair_parts(parts, grammar)


def repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, full ``audit`` and ``repaired_sha256``.

    The digest is computed over the ``role:text`` lines. Per-part digests cannot be combined, so a
    multi-part conversation is streamed through a single task, one part at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    transcript = F.array_join(lines, "\n")
    report_columns = ("conv_id", *METRIC_COLUMNS, "audit")
    digest = F.sha2(transcript, 256).alias("repaired_sha256")
    single_part_report = repairs.where("parts = 1").select(*report_columns, digest)
    schema = to_arrow_schema(single_part_report.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_aggregate_parts(conv_parts)}], schema
            )

    return single_part_report.union(
        repairs.where("parts > 1")
        .select(*report_columns, "part", transcript.alias("transcript"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, single_part_report.schema)
    )


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"].encode())
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


class _Grammar:
    """Precomputed lattice layers. Each arc is one row's edit plus any insertions before it."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._layers = {
            row: self._layer(row) for row in (None, *product(_ROLE_CODES, _FAULTS))
        }

    def layers(
        self, role_codes: str, fault_codes: str, is_last_part: bool
    ) -> list[Layer]:
        return [
            self._layers[row]
            for row in (*zip(role_codes, fault_codes), *[None] * is_last_part)
        ]

    def plan(
        self, role_codes: str, fault_codes: str, entry_state: int, exit_state: int
    ) -> tuple[str, int, list]:
        """Return the audit string, its cost, and (row index, edit, new role if any) per turn."""
        path = find_shortest_path(
            self.layers(role_codes, fault_codes, exit_state == _CLOSED),
            entry_state,
            exit_state,
        )
        turns, state = [], entry_state
        for row_idx, arc in enumerate(path):
            for edit in arc.label.rstrip("D"):
                role, state = _next_turn(state)
                turns.append(
                    (
                        None if edit == "I" else row_idx,
                        edit,
                        None if edit == "K" else role,
                    )
                )
            state = arc.exit
        return "".join(arc.label for arc in path), sum(arc.cost for arc in path), turns

    def _layer(self, row_codes: tuple[str, str] | None) -> Layer:
        """Return the cheapest arc per state pair for a (role, fault) row; None marks the end."""
        layer = [[] for _ in _STATES]
        for state in _STATES[:_CLOSED]:
            arcs = sorted(
                self._arcs(state, row_codes), key=lambda arc: (arc.cost, arc.label)
            )
            best_by_exit = {arc.exit: arc for arc in reversed(arcs)}
            layer[state] = sorted(best_by_exit.values(), key=lambda arc: arc.label)
        return layer

    def _arcs(self, state: int, row_codes: tuple[str, str] | None) -> Iterator[Arc]:
        # Try at most two insertions: a third would reach the same state as the first.
        for n_inserts in range(3):
            for arc in self._edits(state, row_codes):
                cost = n_inserts * self._costs.insert + arc.cost
                yield Arc(arc.exit, cost, "I" * n_inserts + arc.label)
            _, state = _next_turn(state)

    def _edits(self, state: int, row_codes: tuple[str, str] | None) -> Iterator[Arc]:
        if row_codes is None:
            if state in (_START, _ANSWERED):
                yield Arc(_CLOSED, 0)
            return
        (role_code, fault_code), (expected_role, next_state) = row_codes, _next_turn(
            state
        )
        yield Arc(state, self._costs.delete, "D")
        if fault_code in (_BLANK, _DUPLICATE):
            return
        penalty = self._costs.truncated * (fault_code == _TRUNCATED)
        yield Arc(next_state, penalty + self._costs.rerole, "R")
        if role_code == expected_role[0]:
            yield Arc(next_state, penalty, "K")
        if role_code == "s" and state == _START:
            yield Arc(_PROMPTED, penalty, "K")


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return ("assistant", _ANSWERED) if state == _ASKED else ("user", _ASKED)


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one part using a single shuffle."""
    sorted_rows = F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, "text")))
    duplicate_flags = (
        "transform(said, (words, place) -> array_position(said, words) <= place)"
    )
    parts = (
        rows.groupBy("conv_id")
        .agg(sorted_rows.alias("rows"))
        .selectExpr("*", "arrays_zip(rows.role, rows.text) AS said")
        .selectExpr(
            "conv_id",
            "0L AS part",
            "1L AS parts",
            "rows",
            f"{duplicate_flags} AS repeats",
        )
    )
    return _with_row_codes(parts).selectExpr(
        "*",
        f"{_START} AS entry",
        f"{_CLOSED} AS exit",
        "bigint(NULL) AS turn_before",
        "'' AS initial_before",
    )


@leaves_only_result
def _split_into_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Split conversations of any length into parts of up to ``part_rows`` rows.

    The range-partitioned sort includes a unique id, so even identical rows can span partitions.
    """
    sort_keys = ("conv_id", *_SORT_COLUMNS, "id")
    ranked = materialize(
        materialize(rows.withColumn("id", F.monotonically_increasing_id()))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    conv_window = Window.partitionBy("conv_id")
    row_offset = F.sum("size").over(conv_window.orderBy("range")) - F.col("size")
    partition_offsets = (
        ranked.groupBy("conv_id", "range")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .withColumns({"before": row_offset, "total": F.sum("size").over(conv_window)})
    )
    first_occurrences = ranked.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("id").alias("id")
    )
    row = F.struct(*_SORT_COLUMNS, "text").alias("row")
    flagged_row = F.struct("id", row, F.isnull("original").alias("repeat"))
    return _with_row_codes(
        ranked.join(prepare_skewed_lookup(partition_offsets), ["conv_id", "range"])
        .join(first_occurrences.selectExpr("id", "true AS original"), "id", "left")
        .groupBy(
            "conv_id",
            F.expr(f"(before + id - first) div {part_rows} AS part"),
            F.expr(f"(total - 1) div {part_rows} + 1 AS parts"),
        )
        .agg(F.sort_array(F.collect_list(flagged_row)).alias("marked"))
        .selectExpr(
            "conv_id", "part", "parts", "marked.row AS rows", "marked.repeat AS repeats"
        )
    )


def _with_row_codes(parts: DataFrame) -> DataFrame:
    """Replace ``repeats`` with ``initials`` and ``faults``, strings of one code per row."""

    def encode_role(row: Column) -> Column:
        initial = F.substring(row.role, 1, 1)
        return F.when(initial.isin(*_ROLE_CODES), initial).otherwise("?")

    def encode_fault(row: Column, is_duplicate: Column) -> Column:
        return (
            F.when(~row.text.rlike(f"[^{_WHITESPACE}]"), _BLANK)
            .when(is_duplicate, _DUPLICATE)
            .when(~row.text.rlike(rf"[.!?][{_WHITESPACE}]*+\z"), _TRUNCATED)
            .otherwise(_SOUND)
        )

    role_codes = F.transform("rows", encode_role)
    fault_codes = F.zip_with("rows", "repeats", encode_fault)
    code_columns = {
        "initials": F.array_join(role_codes, ""),
        "faults": F.array_join(fault_codes, ""),
    }
    return parts.withColumns(code_columns).drop("repeats")


@leaves_only_result
def _resolve_part_boundaries(
    parts: DataFrame, grammar: _Grammar, parts_per_task: int
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states and the preceding turn and role code."""
    collapse_udf = make_row_udf(
        lambda *args: collapse_layers(grammar.layers(*args)), LAYER_TYPE
    )
    layer = collapse_udf("initials", "faults", F.expr("part = parts - 1"))
    steps = parts.select("conv_id", "part", "parts", layer)
    states = find_shortest_paths(
        steps.toDF("lattice", "step", "steps", "layer"), _START, _CLOSED, parts_per_task
    )
    last_rows = parts.selectExpr(
        "conv_id",
        "part + 1 AS part",
        "array_max(rows.turn) AS turn_before",
        "right(initials, 1) AS initial_before",
    )
    return (
        states.toDF("conv_id", "part", "entry", "exit")
        .join(last_rows, ["conv_id", "part"], "left")
        .fillna({"initial_before": ""})
    )


def _repair_parts(parts: DataFrame, grammar: _Grammar) -> DataFrame:
    def build_turn(planned_turn: Column) -> Column:
        row = F.get("rows", planned_turn.row)
        return F.struct(
            row.turn.alias("turn"),
            F.coalesce(planned_turn.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
            planned_turn.edit.alias("edit"),
        )

    turns = "array_distinct(array_compact(array_append(rows.turn, turn_before)))"
    metric_exprs = {
        "gaps": f"coalesce(array_max({turns}) - array_min({turns}) - size({turns}) + 1, 0)",
        "blank": f"regexp_count(faults, '{_BLANK}')",
        "duplicate": f"regexp_count(faults, '{_DUPLICATE}')",
        "truncated": f"regexp_count(faults, '{_TRUNCATED}')",
        "illegal": "regexp_count(initial_before || initials, '(?!su|ua|au).(?=.)')",
        "cost": "plan.cost",
    }
    turns_type = "array<struct<row: int, edit: string, role: string>>"
    plan_udf = make_row_udf(
        grammar.plan, f"struct<audit: string, cost: long, turns: {turns_type}>"
    )
    return parts.withColumn(
        "plan", plan_udf("initials", "faults", "entry", "exit")
    ).select(
        "conv_id",
        "part",
        "parts",
        *(F.expr(f"bigint({metric_exprs[name]}) AS {name}") for name in METRIC_COLUMNS),
        "plan.audit",
        F.transform("plan.turns", build_turn).alias("turns"),
    )
