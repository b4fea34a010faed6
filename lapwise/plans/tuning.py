"""Select the k-means cluster count and DBSCAN radius from the data, then cluster the sessions."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from lapwise.clustering import dbscan, kmeans, neighbours
from lapwise.clustering.points import distinct_points
from lapwise.plans.session_clusters import session_vectors
from lapwise.runtime import run_concurrently
from lapwise.sources.tables import publish

# Tolerance that ensures the neighbour defining the radius falls within it.
RADIUS_MARGIN = 0.000001


def tune_and_cluster(
    activities: DataFrame,
    output_dir: str,
    k: int | None = None,
    radius: float | None = None,
    min_points: int = dbscan.DEFAULT_MIN_POINTS,
) -> DataFrame:
    """Label every session using k-means across all athletes and DBSCAN per athlete.

    ``k`` defaults to the knee point of the k-means inertia curve, and ``radius`` to that of the
    sorted tenth-neighbour distances. Both curves and the labels are written under ``output_dir``.
    """
    vectors = session_vectors(activities)[1]
    kmeans_labels, dbscan_labels = run_concurrently(
        activities.sparkSession,
        lambda: _cluster_with_kmeans(vectors, output_dir, k),
        lambda: _cluster_with_dbscan(vectors, output_dir, radius, min_points),
    )
    return publish(kmeans_labels.join(dbscan_labels, "id"), f"{output_dir}/labels")


def find_knee_point(curve: DataFrame, among: str = "true") -> Row | None:
    """Return the point (x, y) farthest below the line joining the curve's endpoints.

    Only points matching the SQL predicate ``among`` are candidates, and ties are broken by the
    smallest x. Returns None if there are no candidates.
    """
    points = curve.toDF("x", "y")
    first, last = points.selectExpr("min(struct(x, y))", "max(struct(x, y))").first()
    if first is None:
        return None
    x_fraction = (col("x") - first.x) / max(last.x - first.x, 1)
    distance_below_chord = first.y * (1 - x_fraction) + last.y * x_fraction - col("y")
    return points.filter(among).orderBy(distance_below_chord.desc(), "x").first()


def _cluster_with_kmeans(
    vectors: DataFrame, output_dir: str, k: int | None
) -> DataFrame:
    k_values = sorted({*kmeans.ELBOW_RANGE, k} - {None})
    centres_by_k = kmeans.fit(distinct_points(vectors, by=None), k_values)
    inertias = publish(kmeans.inertias(centres_by_k, k_values), f"{output_dir}/elbow")
    centres = centres_by_k.filter(
        col("k") == (k or find_knee_point(inertias, among="x > 1").x)
    )
    num_clusters = centres.select("cluster").distinct().count()
    labelled = kmeans.with_cluster(vectors, centres)
    return labelled.select("id", "athlete", lit(num_clusters).alias("k"), "cluster")


def _cluster_with_dbscan(
    vectors: DataFrame, output_dir: str, radius: float | None, min_points: int
) -> DataFrame:
    distances = neighbours.k_distance_curve(neighbours.with_k_distance(vectors))
    knee_point = find_knee_point(publish(distances, f"{output_dir}/k_distances"))
    if radius is None:
        radius = knee_point.y + RADIUS_MARGIN if knee_point else dbscan.DEFAULT_RADIUS
    labelled = dbscan.with_density_clusters(
        vectors, radius=radius, min_points=min_points
    )
    return labelled.select("id", lit(float(radius)).alias("radius"), "cluster_dbscan")
