"""Distributed connected components for graphs whose edges may not fit in a single task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stockval.operators.rows import prepare_skewed_lookup, hash_bucket
from stockval.sources.scratch import leaves_only_result, materialize


@leaves_only_result
def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``links`` is an edge list with two id columns. In each iteration, tasks contract their partition
    of the edges to stars, and every edge is then redirected from its root to that root's parent
    (pointer jumping). The number of iterations is logarithmic in the component size.
    """
    endpoint_columns = links.columns
    edges = links.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter("node != root"))
    # Initially the edges may be skewed to one node; after a contraction it has one edge per task.
    partition_keys = ("node", "root")
    while num_tasks := math.ceil(edges.count() / links_per_task):
        partitions = edges.withColumn(
            "task", hash_bucket(num_tasks, *partition_keys)
        ).groupBy("task")
        stars = materialize(_build_local_stars(partitions))
        if num_tasks == 1:
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        with_parents = stars.join(prepare_skewed_lookup(parents), "root", "left")
        edges = materialize(
            with_parents.selectExpr("node", "coalesce(parent, root) AS root").distinct()
        )
        if _are_disjoint_stars(edges):
            break
        partition_keys = ("node",)
    return edges


def with_component_id(
    df: DataFrame, components: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the root of the id in ``node_column``, defaulting to the id itself."""
    roots = components.select(
        F.col("node").alias(node_column), F.col("root").alias(output_column)
    )
    return df.join(roots, node_column, "left").withColumn(
        output_column, F.coalesce(output_column, node_column)
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    members = edges.union(edges.select("root", "root"))
    root_conflicts = members.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("torn")
    )
    return root_conflicts.filter("torn").isEmpty()


def _build_local_stars(partitions: GroupedData) -> DataFrame:
    """Within each partition, link every node directly to the smallest node in its component."""

    def contract_edges(edges: pa.Table) -> pa.Table:
        endpoint_ids = np.concatenate(
            [edges["node"].to_numpy(), edges["root"].to_numpy()]
        )
        nodes, endpoints = np.unique(endpoint_ids, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.table({"node": nodes, "root": nodes[parent]}).filter(
            nodes != nodes[parent]
        )

    return partitions.applyInArrow(contract_edges, "node long, root long")
