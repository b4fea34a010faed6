"""Compute each session's k-nearest-neighbour distance, used to choose a density radius."""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapwise.clustering.cells import PIVOT_ITERATIONS, DISTANCE_TOLERANCE, Cells
from lapwise.clustering.points import (
    POINT_SCHEMA,
    Limits,
    apply_per,
    by_group_size,
    for_all_copies,
)
from lapwise.clustering.vectors import SLAB, VECTOR_COLUMNS, Vectors
from lapwise.operators.ordering import with_row_number
from lapwise.runtime import scratch_table

DEFAULT_NEIGHBOURS = 10

# Only cross-cell searches shuffle an extra copy of a point, so cells are as large as a task allows.
# Each task splits its cell into subcells, which are pruned by the same bound without a shuffle.
MIN_CELLS = 8
POINTS_PER_SUBCELL = 1024


def with_k_distance(
    vectors: DataFrame,
    by: str | None = "athlete",
    k: int = DEFAULT_NEIGHBOURS,
    tolerance: float = 0.0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Replace each vector with its ``k_distance`` within its group; null if group size < ``k``.

    The row itself and duplicate vectors count as neighbours. The result is exact by default. A
    positive ``tolerance`` searches fewer cells and overestimates by at most that fraction.
    """
    compute = partial(
        by_group_size,
        limits=limits,
        in_one_task=partial(_k_distance_for_group, k=k),
        distributed=partial(
            _k_distance_across_cells, k=k, tolerance=tolerance, limits=limits
        ),
        schema="point bigint, k_distance double",
    )
    return for_all_copies(vectors, by, compute)


def k_distance_curve(distances: DataFrame) -> DataFrame:
    """Rank non-null `with_k_distance` values in ascending order, with a 0-based ``position``."""
    non_null = distances.select("id", "k_distance").dropna()
    curve = with_row_number(non_null, [], ["k_distance", "id"], "position", start=0)
    return curve.select("position", "k_distance")


def _k_distance_across_cells(
    points: DataFrame, k: int, tolerance: float, limits: Limits
) -> DataFrame:
    """Get an upper bound from each point's own cell, then search only cells within that bound."""
    cells = Cells.build(points, limits, limits.search_points, MIN_CELLS)
    schema = f"{POINT_SCHEMA}, cell string, nearest array<double>"
    local_knn = scratch_table(
        apply_per(cells.members, ["cell"], partial(_knn_within_cell, k=k), schema)
    )
    queries = local_knn.filter(f"copies < {k}").selectExpr(
        "group",
        "point",
        *VECTOR_COLUMNS,
        "cell AS home",
        f"nearest[{k - 1}] AS bound",
        f"nearest[{k - 1}] / {1 + tolerance}d AS reach",
    )
    cross_cell_distances = cells.search(
        queries,
        local_knn.drop("nearest"),
        partial(_find_closer_distances, k=k),
        "point bigint, k_distance double",
    )
    return (
        local_knn.selectExpr("point", "explode(nearest) AS k_distance")
        .union(cross_cell_distances)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY point ORDER BY k_distance) AS place"
        )
        .filter(f"place = {k}")
        .drop("place")
    )


def _smallest_distances(
    points: pa.Table, candidates: pa.Table, k: int, bounds: np.ndarray
) -> np.ndarray:
    """Return each point's ``k`` smallest distances to the candidates, counting duplicates.

    Missing distances are infinite, and those beyond a point's bound may be omitted. The nearest
    subcell is searched first, then only subcells whose boundary is within the current radius.
    """
    sources = Vectors.of(points)
    targets = Vectors.of(candidates)
    repeats = np.minimum(candidates["copies"].to_numpy(), k)
    pivots = _choose_subcell_pivots(targets)
    subcells = targets.nearest(pivots)[0]
    top_k_sq = np.full((len(points), k), np.inf)

    def search_subcell(subcell: int, query_rows: np.ndarray) -> None:
        query_rows = np.flatnonzero(query_rows)
        member_rows = np.flatnonzero(subcells == subcell)
        if not len(query_rows):
            return
        queries = sources.take(query_rows)
        target_rows = np.repeat(member_rows, repeats[member_rows])
        for start in range(0, len(target_rows), 4 * POINTS_PER_SUBCELL):
            target_batch = targets.take(
                target_rows[start : start + 4 * POINTS_PER_SUBCELL]
            )
            for offset, sq_distances in zip(
                count(step=SLAB), queries.distance_slabs(target_batch)
            ):
                rows = query_rows[offset : offset + SLAB]
                improved = sq_distances.min(axis=1) < np.minimum(
                    bounds[rows] ** 2, top_k_sq[rows, -1]
                )
                merged = np.hstack([top_k_sq[rows[improved]], sq_distances[improved]])
                top_k_sq[rows[improved]] = np.sort(np.partition(merged, k - 1)[:, :k])

    pivot_sq = sources.squared_distances(pivots)
    nearest_subcell = pivot_sq.argmin(axis=1)
    nearest_sq = pivot_sq.min(axis=1)
    for subcell in range(len(pivots)):
        search_subcell(subcell, nearest_subcell == subcell)
    for subcell, separation in enumerate(
        np.sqrt(pivots.squared_distances(pivots)) + DISTANCE_TOLERANCE
    ):
        radius = np.minimum(bounds, np.sqrt(top_k_sq[:, -1])) + DISTANCE_TOLERANCE
        search_subcell(
            subcell,
            (nearest_subcell != subcell)
            & (
                pivot_sq[:, subcell] - nearest_sq
                <= 2 * radius * separation[nearest_subcell] + DISTANCE_TOLERANCE
            ),
        )
    return np.sqrt(top_k_sq)


def _choose_subcell_pivots(vectors: Vectors) -> Vectors:
    pivots = vectors.take(np.arange(0, len(vectors), POINTS_PER_SUBCELL))
    for _ in range(PIVOT_ITERATIONS if len(pivots) > 1 else 0):
        labels = np.unique(vectors.nearest(pivots)[0], return_inverse=True)[1]
        pivots = vectors.means(labels, np.ones(len(vectors)))
    return pivots


def _local_knn_distances(points: pa.Table, k: int) -> np.ndarray:
    nearest = _smallest_distances(points, points, k, np.full(len(points), np.inf))
    nearest[np.arange(k) < points["copies"].to_numpy()[:, None]] = 0
    return nearest


def _k_distance_for_group(points: pa.Table, k: int) -> pa.Table:
    kth = _local_knn_distances(points, k)[:, -1]
    return pa.table(
        {"point": points["point"], "k_distance": pa.array(kth, mask=np.isinf(kth))}
    )


def _knn_within_cell(points: pa.Table, k: int) -> pa.Table:
    offsets = np.arange(len(points) + 1) * k
    nearest = pa.ListArray.from_arrays(offsets, _local_knn_distances(points, k).ravel())
    return points.append_column("nearest", nearest)


def _find_closer_distances(visitors: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    """Return distances to this cell's points that are below each query point's own-cell bound."""
    bounds = visitors["bound"].to_numpy()
    nearest = _smallest_distances(visitors, residents, k, bounds)
    rows, ranks = np.nonzero(nearest < bounds[:, None])
    return pa.table(
        {"point": visitors["point"].take(rows), "k_distance": nearest[rows, ranks]}
    )
