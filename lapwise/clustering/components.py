"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapwise.operators.keys import lookup
from lapwise.runtime import scratch_table


def connected_components(
    edges: DataFrame, max_task_edges: int, depth: int = 0
) -> DataFrame:
    """Label each ``node`` linked by ``(source, target)`` edges with its component's minimum id.

    The graph is contracted while it has more than ``max_task_edges`` edges. Nodes that choose the
    same random representative among their neighbours are merged, so only a fraction remain after
    each round (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    edges = scratch_table(
        edges.selectExpr(*endpoints).filter("source < target").distinct()
    )
    if edges.count() <= max_task_edges:
        return edges.coalesce(1).mapInArrow(
            _label_components, "node bigint, component bigint"
        )

    pairs = "source, source, source, target, target, source, target, target"
    representatives = scratch_table(
        edges.selectExpr(f"stack(4, {pairs}) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, xxhash64(neighbour, {depth})) AS leader"))
    )
    min_nodes = representatives.groupBy("leader").agg(expr("min(node) AS merged"))
    merges = scratch_table(
        lookup(representatives, min_nodes, ["leader"]).select("node", "merged")
    )
    for endpoint in ("source", "target"):
        edges = lookup(edges, merges.toDF(endpoint, f"merged_{endpoint}"), [endpoint])
    contracted = edges.selectExpr("merged_source AS source", "merged_target AS target")
    labels = connected_components(contracted, max_task_edges, depth + 1).toDF(
        "merged", "component"
    )
    return lookup(merges, labels, ["merged"]).selectExpr(
        "node", "coalesce(component, merged) AS component"
    )


def _label_components(batches):
    """Label components in memory using union-find.

    Each round links every root to its smallest adjacent root and compresses paths, until
    convergence.
    """
    edge_arrays = [
        np.column_stack([batch["source"], batch["target"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
