"""Shortest paths through layered lattices, using the auction algorithm (Bertsekas, 1991).

Each node has a *price*, a lower bound on its distance to the goal. An arc is *tight* if its cost
equals the price decrease along it. The algorithm maintains a single path. It extends the path along
a tight arc if the last node has one; otherwise it raises that node's price and backtracks.

Once the path reaches the goal, all shortest paths from its origin consist of tight arcs. Prices
only increase, so an arc that the path skipped cannot have become tight since. Following the first
tight arc of each node therefore yields the first shortest path in arc order.

A lattice too long for one task is split into segments. Each is collapsed into a single layer of
*shortcuts*, and solving the resulting shorter lattice gives each segment's entry and exit states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockval.llm.frames import make_row_udf
from stockval.sources.scratch import materialize

LAYER_TYPE = "array<array<struct<exit: int, cost: long, label: string>>>"

# A price increase can force backtracking all the way to the origin. Processing this many layers at
# a time, backwards from the goal, avoids quadratic running time.
STRIDE = 16


class Arc(NamedTuple):
    exit: int
    cost: int
    label: str = ""


# The outgoing arcs of each state, in order of preference.
Layer = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def find_shortest_path(layers: Sequence[Layer], entry: int, goal: int) -> list[Arc]:
    """Return the shortest path from ``entry`` to ``goal``, one arc per layer. Arc order breaks ties."""
    prices = _compute_prices(layers, [entry], goal)
    if prices[0][entry] == inf:
        raise ValueError(f"no path leads from state {entry} to state {goal}")
    return [arc for _, arc in _tight_arcs(layers, prices, entry)]


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse ``layers`` into one layer with an arc per shortest path, preserving preference order."""
    states = range(len(layers[0]))
    paths_by_entry: list[list[tuple[list[int], Arc]]] = [[] for _ in states]
    for goal in states:
        prices = _compute_prices(layers, states, goal)
        for entry in states:
            if prices[0][entry] < inf:
                arc_indices = [
                    arc_index for arc_index, _ in _tight_arcs(layers, prices, entry)
                ]
                paths_by_entry[entry].append((arc_indices, Arc(goal, prices[0][entry])))
    return [[arc for _, arc in sorted(paths)] for paths in paths_by_entry]


def find_shortest_paths(
    steps: DataFrame, start: int, goal: int, steps_per_task: int
) -> DataFrame:
    """Return each step's ``entry`` and ``exit`` state on its lattice's shortest path.

    This is the distributed version of ``find_shortest_path``, for many lattices of any length.
    ``steps`` has one row per ``layer``, with its ``lattice``, zero-based ``step`` index and the
    lattice's total number of ``steps``. The number of Spark jobs is logarithmic in that total.
    """
    segments = materialize(
        steps.groupBy(
            "lattice",
            F.expr(f"step div {steps_per_task} AS stretch"),
            F.expr(f"(steps - 1) div {steps_per_task} + 1 AS stretches"),
        ).agg(
            F.sort_array(F.collect_list(F.struct("step", "layer")))["layer"].alias(
                "layers"
            )
        )
    )
    with_endpoints = segments.filter("stretches = 1").selectExpr(
        "*", f"{start} entry", f"{goal} exit"
    )
    if not (multi_segment := segments.filter("stretches > 1")).isEmpty():
        layer = make_row_udf(
            lambda layers: collapse_layers(_deserialize_layers(layers)), LAYER_TYPE
        )("layers")
        collapsed = multi_segment.select("lattice", "stretch", "stretches", layer)
        endpoints = find_shortest_paths(
            collapsed.toDF("lattice", "step", "steps", "layer"),
            start,
            goal,
            steps_per_task,
        )
        endpoints = endpoints.withColumnRenamed("step", "stretch")
        with_endpoints = with_endpoints.unionByName(
            multi_segment.join(endpoints, ["lattice", "stretch"])
        )

    def find_transitions(
        layers: list, entry: int, last_exit: int
    ) -> list[tuple[int, int]]:
        exits = [
            arc.exit
            for arc in find_shortest_path(_deserialize_layers(layers), entry, last_exit)
        ]
        return list(zip([entry, *exits], exits))

    transitions = make_row_udf(
        find_transitions, "array<struct<entry: int, exit: int>>"
    )("layers", "entry", "exit")
    return with_endpoints.select(
        "lattice", "stretch", F.posexplode_outer(transitions)
    ).selectExpr("lattice", f"stretch * {steps_per_task} + pos AS step", "col.*")


def _compute_prices(
    layers: Sequence[Layer], entries: Iterable[int], goal: int
) -> Prices:
    """Compute prices by depth and state, exact along the first shortest path from each entry."""
    states = range(len(layers[0]))
    prices: Prices = [[] for _ in layers] + [
        [0 if state == goal else inf for state in states]
    ]
    for start in reversed(range(0, len(layers), STRIDE)):
        stop = min(start + STRIDE, len(layers))
        for depth in reversed(range(start, stop)):
            min_cost = min(arc.cost for arcs in layers[depth] for arc in arcs)
            prices[depth] = [min(prices[depth + 1]) + min_cost] * len(states)
        for origin in states if start else entries:
            _raise_prices(layers, prices, origin, start, stop)
    return prices


def _raise_prices(
    layers: Sequence[Layer], prices: Prices, origin: int, start: int, stop: int
) -> None:
    """Raise prices until tight arcs connect ``origin`` to depth ``stop``, or it proves unreachable."""
    path = [origin]
    while (depth := start + len(path) - 1) < stop and prices[start][origin] < inf:
        state, next_prices = path[-1], prices[depth + 1]
        best_cost, best_exit = inf, state
        for arc in layers[depth][state]:
            if (total_cost := arc.cost + next_prices[arc.exit]) < best_cost:
                best_cost, best_exit = total_cost, arc.exit
        if best_cost == prices[depth][state]:
            path.append(best_exit)
        else:
            prices[depth][state] = best_cost
            if depth > start:
                path.pop()


def _tight_arcs(
    layers: Sequence[Layer], prices: Prices, state: int
) -> Iterator[tuple[int, Arc]]:
    """Follow the first tight arc of each node from ``state``, yielding ``(arc index, arc)``."""
    for layer, current_prices, next_prices in zip(layers, prices, prices[1:]):
        total_costs = [arc.cost + next_prices[arc.exit] for arc in layer[state]]
        arc_index = total_costs.index(current_prices[state])
        yield arc_index, layer[state][arc_index]
        state = layer[state][arc_index].exit


def _deserialize_layers(serialized: list) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in serialized]
