"""Spatially partition large groups into cells, so points are only compared with nearby cells.

Oversized cells are split recursively by assigning each point to its nearest pivot, until every leaf
fits in one task. A search traverses the tree level by level and prunes cells that are provably
outside the search radius. Sampling is only used to choose pivots, so it affects performance but not
results. Pivots are stored in DataFrames, so nothing is collected or broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from lapwise.clustering.points import (
    POINT_COLUMNS,
    POINT_SCHEMA,
    Limits,
    apply_per,
    meet,
    uniform,
)
from lapwise.clustering.vectors import VECTOR_SCHEMA, Vectors
from lapwise.operators.keys import lookup
from lapwise.runtime import materialize, scratch_table
from lapwise.schemas import BOOLEAN, build_schema

MAX_PIVOTS = 512
SAMPLE_PER_PIVOT = 48
PIVOT_ITERATIONS = 4

# Target leaf size as a fraction of the limit, so that skewed splits rarely need another level.
LEAF_FILL_FACTOR = 0.25

# A cell with more than this fraction of its parent's points has no spatial structure to split on.
STALLED_SPLIT_RATIO = 0.9

# Tolerance for floating-point error in the distance bounds.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Cells:
    """A pivot tree that partitions points into cells.

    ``members`` holds the points with their leaf ``cell``, and ``levels`` the pivots at each depth.
    A cell is identified by its path, ``<group>/<pivot>/<pivot>``. Each pivot row links a parent
    ``cell`` to a ``child`` and stores the child's ``radius`` and ``is_leaf`` flag.
    """

    members: DataFrame
    levels: list[DataFrame]
    limits: Limits
    leaf_points: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        limits: Limits,
        leaf_points: int | None = None,
        min_leaves: int = 2,
    ) -> "Cells":
        """Split every group at least once, repeating until no cell exceeds ``leaf_points``."""
        leaf_points = leaf_points or limits.task_points
        pending = points.selectExpr(*POINT_COLUMNS, "string(group) AS cell")
        sizes = _count_by_cell(pending).withColumn("stalled", lit(False))
        leaves, levels = [], []
        while True:
            assigned, level = _split_cells(
                pending, sizes, limits, leaf_points, min_leaves, len(levels)
            )
            levels.append(level)
            sizes = level.filter("NOT is_leaf").selectExpr(
                "child AS cell", "size", "stalled"
            )
            if sizes.isEmpty():
                return cls(
                    reduce(DataFrame.union, leaves, assigned),
                    levels,
                    limits,
                    leaf_points,
                )
            leaves.append(lookup(assigned, sizes, ["cell"], "left_anti"))
            pending = lookup(assigned, sizes, ["cell"], "left_semi")

    def search(
        self,
        visitors: DataFrame,
        candidates: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``compare(visitors, candidates)`` for each leaf and the query points in its range.

        ``visitors`` are the query points, each with a search radius in ``reach``. ``candidates``
        are the tree's members, with any columns. If both have a ``rank``, a query point also skips
        cells with no higher-ranked candidate. A query point with a ``home`` skips that leaf.
        """
        pending = visitors.withColumn("cell", expr("string(group)")).drop("group")
        routed_schema = build_schema(pending.schema, is_leaf=BOOLEAN)
        leaf_queries = []
        for depth, pivots in enumerate(self.levels):
            if "rank" in visitors.columns:
                child = expr(f"substring_index(cell, '/', {depth + 2}) AS child")
                max_ranks = candidates.groupBy(child).agg(expr("max(rank) AS rank"))
                pivots = pivots.join(max_ranks, "child")
            routed = _cogroup_by_cell(
                pending, pivots, _route_queries, routed_schema, self.limits
            )
            routed = scratch_table(
                routed.filter("cell != home") if "home" in routed.columns else routed
            )
            leaf_queries.append(routed.filter("is_leaf").drop("is_leaf", "home"))
            pending = routed.filter("NOT is_leaf").drop("is_leaf")
        leaf_limits = replace(self.limits, task_points=self.leaf_points)
        return _cogroup_by_cell(
            reduce(DataFrame.union, leaf_queries),
            candidates,
            compare,
            schema,
            leaf_limits,
        )


def _count_by_cell(points: DataFrame) -> DataFrame:
    return scratch_table(points.groupBy("cell").agg(expr("count(*) AS size")))


def _split_cells(
    points: DataFrame,
    sizes: DataFrame,
    limits: Limits,
    leaf_points: int,
    min_leaves: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Build one tree level. Return the points assigned to child cells and the level's pivots."""
    pivots = _choose_pivots(points, sizes, leaf_points, min_leaves, seed)
    hashed = points.withColumn("lot", expr("xxhash64(cell, point)"))
    schema = f"{POINT_SCHEMA}, cell string, offset double"
    assigned = scratch_table(
        _cogroup_by_cell(hashed, pivots, _assign_to_pivots, schema, limits, sizes)
    )
    children = assigned.groupBy(expr("cell AS child")).agg(
        expr("count(*) AS size"), expr("max(offset) AS radius")
    )
    flag_columns = {
        "is_leaf": expr(f"size <= {leaf_points}"),
        "stalled": expr(f"size > {STALLED_SPLIT_RATIO} * parent_size"),
    }
    level = pivots.withColumnRenamed("size", "parent_size").join(children, "child")
    return assigned.drop("offset"), scratch_table(level.withColumns(flag_columns))


def _cogroup_by_cell(
    visitors: DataFrame,
    candidates: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    limits: Limits,
    sizes: DataFrame | None = None,
) -> DataFrame:
    sizes = _count_by_cell(visitors) if sizes is None else sizes
    return meet(visitors, candidates, "cell", sizes, func, schema, limits)


def _choose_pivots(
    points: DataFrame, sizes: DataFrame, leaf_points: int, min_leaves: int, seed: int
) -> DataFrame:
    """Choose each cell's pivots, with even fan-out over as few levels as `MAX_PIVOTS` allows."""
    leaves_expr = f"greatest(size / {leaf_points * LEAF_FILL_FACTOR}d, {min_leaves})"
    fanout_expr = f"int(ceil(pow({leaves_expr}, 1 / ceil(log({MAX_PIVOTS}, {leaves_expr}))))) AS wanted"
    sample = lookup(
        points, sizes.selectExpr("*", fanout_expr), ["cell"], "inner"
    ).filter(f"{uniform(seed)} * size <= wanted * {SAMPLE_PER_PIVOT}")
    schema = f"cell string, child string, size bigint, stalled boolean, {VECTOR_SCHEMA}"
    return materialize(
        apply_per(sample, ["cell"], partial(_fit_pivots, seed=seed), schema)
    )


def _fit_pivots(sample: pa.Table, seed: int) -> pa.Table:
    """Fit pivots with randomly initialized k-means, dropping those with too few assigned points.

    A stalled cell gets identical pivots instead, and its points are hash-partitioned among them.
    """
    cell = (
        sample.select(["cell", "size", "stalled", "wanted"]).slice(0, 1).to_pylist()[0]
    )
    vectors = Vectors.of(sample)
    weights = np.ones(len(sample))
    num_pivots = min(cell.pop("wanted"), len(sample))
    if cell["stalled"]:
        pivots = vectors.means(np.zeros(len(sample), int), weights).take(
            np.zeros(num_pivots, int)
        )
    else:
        pivots = vectors.take(
            np.random.default_rng(seed).permutation(len(sample))[:num_pivots]
        )
        for _ in range(PIVOT_ITERATIONS):
            distance_blocks = vectors.distance_slabs(pivots)
            labels = np.concatenate([block.argmin(axis=1) for block in distance_blocks])
            retained_labels = np.flatnonzero(
                np.bincount(labels) >= len(sample) / num_pivots / 4
            )
            pivots = vectors.means(labels, weights).take(retained_labels)
    cell_columns = {name: [value] * len(pivots) for name, value in cell.items()}
    children = [f"{cell['cell']}/{i}" for i in range(len(pivots))]
    return pa.table({**cell_columns, "child": children, **pivots.columns()})


def _assign_to_pivots(points: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign each point to its nearest pivot's child cell, with the distance as ``offset``."""
    pivots = pivots.sort_by("child")
    nearest, sq_dists = Vectors.of(points).nearest(Vectors.of(pivots))
    if pivots["stalled"][0].as_py():
        nearest = points["lot"].to_numpy() % len(pivots)
    assigned = points.select(POINT_COLUMNS).append_column(
        "cell", pivots["child"].take(nearest)
    )
    return assigned.append_column("offset", [np.sqrt(sq_dists)])


def _route_queries(visitors: pa.Table, pivots: pa.Table) -> pa.Table:
    """Replicate each query point to the child cells that may have a point in its search radius.

    A child is pruned if its bounding ball is out of range. It is also pruned if the hyperplane
    bisecting its pivot and the query's nearest pivot is out of range, since all of the child's
    points lie beyond that hyperplane.
    """
    centroids = Vectors.of(pivots)
    sq_dists = Vectors.of(visitors).squared_distances(centroids)
    radii = visitors["reach"].to_numpy()[:, None] + DISTANCE_TOLERANCE
    pivot_dists = np.sqrt(centroids.squared_distances(centroids))[
        sq_dists.argmin(axis=1)
    ]
    in_range = np.sqrt(sq_dists) <= radii + pivots["radius"].to_numpy()
    in_range &= (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * radii * (pivot_dists + DISTANCE_TOLERANCE) + DISTANCE_TOLERANCE
    )
    if "rank" in visitors.column_names:
        in_range &= pivots["rank"].to_numpy() > visitors["rank"].to_numpy()[:, None]
    query_idx, pivot_idx = np.nonzero(in_range)
    cell_col_idx = visitors.column_names.index("cell")
    routed = visitors.take(query_idx).set_column(
        cell_col_idx, "cell", pivots["child"].take(pivot_idx)
    )
    return routed.append_column("is_leaf", pivots["is_leaf"].take(pivot_idx))
