"""Exact, deterministic DBSCAN (Ester et al., 1996) without materializing all neighbour pairs.

In dense data, a large fraction of all pairs lies within the radius. Large groups are therefore
clustered in three steps, each of which greatly reduces the work for the next:

1. Within each cell, find the confirmed core points and their connected components.
2. Cluster a few probe points from every cell to merge the components of dense regions.
3. Search across cells only from unconfirmed points, and from each component to larger components.

A component or cluster is identified by its ``anchor``, the minimum id among its core points.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from lapwise.clustering.cells import Cells
from lapwise.clustering.components import connected_components
from lapwise.clustering.points import (
    POINT_COLUMNS,
    POINT_SCHEMA,
    Limits,
    apply_per,
    by_group_size,
    for_all_copies,
)
from lapwise.clustering.vectors import Vectors
from lapwise.operators.keys import lookup
from lapwise.operators.ordering import with_row_number
from lapwise.runtime import scratch_table

# A core point has at least this many rows, including itself, within this radius.
DEFAULT_MIN_POINTS = 5
DEFAULT_RADIUS = 2.0
NOISE = -1

# Probing is only worthwhile when there are enough cells to make the cross-cell search expensive.
CORE_POINTS_PER_PROBE = 64
MIN_PROBES = 1000

# Keeps the radius inclusive despite floating-point error.
_RADIUS_TOLERANCE = 1e-10


def with_density_clusters(
    vectors: DataFrame,
    by: str | None = "athlete",
    radius: float = DEFAULT_RADIUS,
    min_points: int = DEFAULT_MIN_POINTS,
    limits: Limits = Limits(),
) -> DataFrame:
    """Replace each vector with its ``cluster_dbscan`` label and ``role``: core, border or noise.

    Clusters are numbered from 0 within each group, ordered by minimum core point id. A border point
    gets the lowest-numbered cluster it is reachable from, and noise is labelled -1.
    """
    return for_all_copies(vectors, by, _Dbscan(radius, min_points, limits).label)


@dataclass(frozen=True)
class _Dbscan:
    """DBSCAN parameters and steps. Driver-side methods come first, then executor-side methods."""

    radius: float
    min_points: int
    limits: Limits

    def label(self, points: DataFrame) -> DataFrame:
        schema = "point bigint, cluster_dbscan int, role string"
        return by_group_size(
            points, self.limits, self._label_group, self._label_cells, schema
        )

    def _label_cells(self, points: DataFrame) -> DataFrame:
        """Cluster large groups using the three steps in the module docstring.

        Unconfirmed points rank below all components of confirmed core points.
        """
        cells = Cells.build(points, self.limits)
        schema = (
            f"{POINT_SCHEMA}, cell string, sure boolean, scout boolean, anchor bigint"
        )
        members = scratch_table(
            apply_per(cells.members, ["cell"], self._parts_of_cell, schema)
        )
        if not members.filter("scout").offset(MIN_PROBES).isEmpty():
            members = self._merged(members, self._scout_links(members))
        sizes = members.groupBy("group", "anchor", "sure").agg(expr("count(*) AS size"))
        # Ranks are only compared, so they may have gaps.
        rank = monotonically_increasing_id() + 1
        components = scratch_table(
            sizes.orderBy("sure", "size", "anchor").withColumn("rank", rank)
        )
        members = lookup(members, components.select("anchor", "rank"), ["anchor"])
        labels = scratch_table(
            self._label_parts(components, self._contacts(cells, members, components))
        )
        return lookup(members, labels, ["anchor"]).selectExpr(
            "point",
            f"coalesce(cluster, {NOISE}) AS cluster_dbscan",
            "CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role",
        )

    def _scout_links(self, members: DataFrame) -> DataFrame:
        """Return edges between components whose probes (all core points) connect via probes."""
        probes = members.filter("scout")
        labels = _Dbscan(self.radius, 1, self.limits).label(
            probes.select(POINT_COLUMNS)
        )
        cluster_anchors = scratch_table(
            probes.join(labels, "point")
            .select("group", "cluster_dbscan", "anchor")
            .distinct()
        )
        roots = cluster_anchors.groupBy("group", "cluster_dbscan").agg(
            expr("min(anchor) AS target")
        )
        edges = lookup(cluster_anchors, roots, ["group", "cluster_dbscan"])
        return edges.selectExpr("anchor AS source", "target")

    def _merged(self, df: DataFrame, edges: DataFrame) -> DataFrame:
        """Replace each ``anchor`` with the minimum anchor connected to it through ``edges``."""
        components = connected_components(edges, self.limits.task_edges).toDF(
            "anchor", "least"
        )
        joined = lookup(df, scratch_table(components), ["anchor"])
        return joined.withColumn("anchor", expr("coalesce(least, anchor)")).drop(
            "least"
        )

    def _contacts(
        self, cells: Cells, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return edges between adjacent components.

        For an unconfirmed ``source``, ``rows`` counts its neighbours in the ``target`` component.
        """
        max_ranks = (
            components.filter("sure").groupBy("group").agg(expr("max(rank) AS rank"))
        )
        lower_ranked = lookup(
            members, scratch_table(max_ranks), ["group", "rank"], "left_anti"
        )
        queries = lower_ranked.selectExpr(
            *POINT_COLUMNS,
            "anchor",
            "if(sure, rank, 0) AS rank",
            f"{self.radius}d AS reach",
        )
        schema = "source bigint, target bigint, rows bigint"
        edges = cells.search(queries, members, self._touching, schema)
        return scratch_table(
            edges.groupBy("source", "target").agg(expr("sum(rows) AS rows"))
        )

    def _label_parts(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        """Assign a ``cluster`` to each ``anchor`` that is a core point or is adjacent to one."""
        counts = edges.groupBy(expr("source AS anchor")).agg(expr("sum(rows) AS crowd"))
        dense = components.join(counts, "anchor", "left").filter(
            f"sure OR crowd >= {self.min_points}"
        )
        cores = scratch_table(dense.selectExpr("group", "anchor", "anchor AS part"))

        core_edges = edges
        for end in ("source", "target"):
            core_edges = lookup(
                core_edges, cores.selectExpr(f"part AS {end}"), [end], "left_semi"
            )
        merged = self._merged(cores, core_edges)
        roots = merged.filter("part = anchor").drop("part")
        cluster_ids = with_row_number(roots, ["group"], ["anchor"], "cluster", start=0)
        clusters = lookup(merged, cluster_ids, ["group", "anchor"]).select(
            "part", "cluster"
        )

        # Only core points have a self-loop after the join, distinguishing them from border points.
        reachable = edges.select("source", "target").union(cores.select("part", "part"))
        return (
            lookup(reachable, clusters.toDF("target", "cluster"), ["target"], "inner")
            .groupBy(expr("source AS anchor"))
            .agg(
                expr("int(min(cluster)) AS cluster"),
                expr("some(source = target) AS is_core"),
            )
        )

    def _within_radius(self, points: pa.Table, candidates: pa.Table) -> np.ndarray:
        blocks = Vectors.of(points).distance_slabs(Vectors.of(candidates))
        return np.concatenate(
            [block <= self.radius**2 + _RADIUS_TOLERANCE for block in blocks]
        )

    def _grow_clusters(self, points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Run DBSCAN on these points alone and return the core point mask and cluster labels."""
        adjacency = self._within_radius(points, points)
        is_core = (
            np.einsum("ij,j->i", adjacency, points["copies"].to_numpy())
            >= self.min_points
        )
        clusters = np.full(len(points), NOISE, np.int32)
        cluster_id = 0
        for seed in np.flatnonzero(is_core):
            if clusters[seed] == NOISE:
                clusters[seed], frontier = cluster_id, [seed]
                while len(frontier):
                    reached = adjacency[frontier].any(axis=0) & (clusters == NOISE)
                    clusters[reached] = cluster_id
                    frontier = np.flatnonzero(reached & is_core)
                cluster_id += 1
        return is_core, clusters

    def _label_group(self, points: pa.Table) -> pa.Table:
        is_core, clusters = self._grow_clusters(points)
        roles = np.select([is_core, clusters != NOISE], ["core", "border"], "noise")
        return pa.table(
            {"point": points["point"], "cluster_dbscan": clusters, "role": roles}
        )

    def _parts_of_cell(self, points: pa.Table) -> pa.Table:
        """Find the connected components of a cell's core points and select probe points.

        A point that is not confirmed as core within its own cell forms a singleton component.
        """
        is_core, clusters = self._grow_clusters(points)
        anchors = points["point"].to_numpy().copy()
        is_probe = np.zeros(len(points), bool)
        _, first_indices = np.unique(clusters[is_core], return_index=True)
        anchors[is_core] = anchors[is_core][first_indices][clusters[is_core]]
        is_probe[
            np.flatnonzero(is_core)[CORE_POINTS_PER_PROBE // 2 :: CORE_POINTS_PER_PROBE]
        ] = True
        columns = {name: points[name] for name in points.column_names}
        return pa.table(
            {**columns, "sure": is_core, "scout": is_probe, "anchor": anchors}
        )

    def _touching(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Aggregate this cell's neighbouring points to one row per pair of adjacent components."""
        queries = queries.sort_by("anchor")
        candidates = candidates.sort_by("anchor")
        sources, source_starts = np.unique(
            queries["anchor"].to_numpy(), return_index=True
        )
        targets, target_starts = np.unique(
            candidates["anchor"].to_numpy(), return_index=True
        )
        adjacency = np.logical_or.reduceat(
            self._within_radius(queries, candidates), source_starts
        )
        capped_counts = np.minimum(
            candidates["copies"].to_numpy(), self.min_points
        ).astype(np.int32)
        counts = np.add.reduceat(
            adjacency * capped_counts, target_starts, axis=1, dtype=np.int64
        )
        src, dst = np.nonzero(counts)
        return pa.table(
            {"source": sources[src], "target": targets[dst], "rows": counts[src, dst]}
        )
