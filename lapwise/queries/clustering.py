"""Feature engineering, clustering and nearest-neighbour queries for the stored sessions."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.clustering import dbscan, features, kmeans, neighbours
from lapwise.clustering.features import METRICS
from lapwise.clustering.points import distinct_points
from lapwise.functions.numbers import metres_to_km
from lapwise.plans import session_clusters, tuning
from lapwise.plans.session_clusters import SessionKinds, session_vectors
from lapwise.queries import sql
from lapwise.queries.sync import load_backlog
from lapwise.runtime import new_scratch_path
from lapwise.sources.dataset import load_stored_activities

K_DISTANCE_TOLERANCE = 0.1


def impute_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the ten clustering metrics and the workout type."""
    return features.impute(load_stored_activities(spark, data_dir))


IMPUTE_SESSION_METRICS_SQL = f"""
SELECT id, {", ".join(f"coalesce({m}, avg({m}) OVER (), 0) AS {m}" for m in METRICS)},
    coalesce(workout_type, 0) AS workout_type
FROM stored_activities
"""


def standardize_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ten clustering metrics to z-scores."""
    return features.standardize(load_stored_activities(spark, data_dir))


_Z_SCORE = (
    "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}"
)
STANDARDIZE_SESSION_METRICS_SQL = f"""
SELECT id, {", ".join(map(_Z_SCORE.format, METRICS))} FROM ({IMPUTE_SESSION_METRICS_SQL})
"""


def tfidf_session_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the tokens in each session's type."""
    return session_clusters.token_weights(load_stored_activities(spark, data_dir))


TFIDF_SESSION_TYPE_SQL = rf"""
WITH words AS (
    SELECT id, unnest(regexp_extract_all(lower(coalesce(type_seance, 'None')), '[\pL\pN_]{{2,}}'))
        AS token
    FROM {sql.STORED_ACTIVITIES}
), terms AS (
    SELECT id, token, (dense_rank() OVER (ORDER BY token) - 1)::INT AS token_index,
        count(*)::INT AS tf,
        ln((SELECT 1 + count(*) FROM stored_activities) / (1 + count(*) OVER (PARTITION BY token)))
            + 1 AS idf
    FROM words GROUP BY id, token
)
SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS weight FROM terms
"""


def session_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every session's feature vector and return one row per vector entry."""
    output_dir = new_scratch_path(spark, "features")
    return session_clusters.save_feature_matrix(
        load_stored_activities(spark, data_dir), output_dir
    )


SESSION_FEATURE_MATRIX_SQL = f"""
WITH tokens AS ({TFIDF_SESSION_TYPE_SQL})
SELECT id, token_index AS feature_index, 'token' AS kind, token AS feature, weight AS value
FROM tokens
UNION ALL
SELECT id, ((SELECT count(DISTINCT token) FROM tokens) + unnest(range({len(METRICS)})))::INT,
    'metric', unnest({METRICS}), unnest([{", ".join(METRICS)}])
FROM ({STANDARDIZE_SESSION_METRICS_SQL})
"""


def _build_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_vectors(load_stored_activities(spark, data_dir))[1]


def _fit_session_clusters(spark: SparkSession, data_dir: str) -> SessionKinds:
    return SessionKinds.fit(*session_vectors(load_stored_activities(spark, data_dir)))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means inertia for 1 to 14 clusters, for choosing k by the elbow method."""
    return kmeans.elbow_curve(
        distinct_points(_build_session_vectors(spark, data_dir), by=None)
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to one of nine clusters and compute its distance to the centre."""
    model, vectors = session_vectors(load_stored_activities(spark, data_dir))
    return kmeans.with_cluster(
        vectors.drop("athlete"), SessionKinds.fit(model, vectors).centres
    )


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre's feature values and the size of each of the nine session clusters."""
    cluster_summary = _fit_session_clusters(spark, data_dir).describe()
    return cluster_summary.select("cluster", "kind", "feature", "value", "cluster_size")


def kmeans_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's centre and its non-null count per column."""
    return _fit_session_clusters(spark, data_dir).column_counts(
        load_stored_activities(spark, data_dir)
    )


def kmeans_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions with a separate k-means model for each athlete."""
    return session_clusters.cluster_each_athlete(
        load_stored_activities(spark, data_dir)
    )


def kmeans_label_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the history, then reload it to label stored and backlog sessions."""
    model_path = new_scratch_path(spark, "model")
    _fit_session_clusters(spark, data_dir).save(model_path)
    backlog = load_backlog(spark, data_dir, *METRICS).withColumn(
        "distance", metres_to_km()
    )
    stored = load_stored_activities(spark, data_dir).selectExpr(
        *backlog.columns, "false AS is_new"
    )
    sessions = stored.union(backlog.selectExpr("*", "true AS is_new"))
    labelled = SessionKinds.load(spark, model_path).label(sessions, "is_new")
    return labelled.select("id", "athlete", "is_new", "cluster")


def session_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's type with its k-means and DBSCAN cluster labels."""
    output_dir = new_scratch_path(spark, "clusters")
    return session_clusters.cluster_sessions(
        load_stored_activities(spark, data_dir), output_dir
    )


def tune_session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sessions with k-means and DBSCAN, choosing k and the radius by knee-point detection."""
    return tuning.tune_and_cluster(
        load_stored_activities(spark, data_dir), new_scratch_path(spark, "tuned")
    )


def kth_neighbor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's distance to its tenth nearest neighbour from the same athlete."""
    return neighbours.with_k_distance(
        _build_session_vectors(spark, data_dir), by="athlete"
    )


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted tenth-neighbour distances used to choose the DBSCAN radius."""
    return neighbours.k_distance_curve(kth_neighbor_distance(spark, data_dir))


def approx_k_distance_all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tenth-neighbour distances across all sessions, overestimating by at most 10%."""
    vectors = _build_session_vectors(spark, data_dir)
    return neighbours.with_k_distance(vectors, by=None, tolerance=K_DISTANCE_TOLERANCE)


def dbscan_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN per athlete, labelling each session with a cluster or as noise."""
    return dbscan.with_density_clusters(
        _build_session_vectors(spark, data_dir), by="athlete"
    )


def dbscan_all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN across all athletes, labelling each session with a cluster or as noise."""
    return dbscan.with_density_clusters(
        _build_session_vectors(spark, data_dir), by=None
    )
