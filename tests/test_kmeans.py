"""K-means has no unique solution, so these tests check the invariants of a converged fit."""

import numpy as np
import pytest
from lapwise.plans.tuning import tune_and_cluster
from lapwise.queries import clustering
from lapwise.sources.dataset import load_stored_activities
from lapwise.sources.tables import read_published
from tests import brute_force
from tests.brute_force import (
    cluster_means,
    pairwise_distances,
    build_feature_matrix,
    nearest_centroid_fraction,
)
from tests.odd_data import write_dataset
from tests.support import records, to_sorted_tuples


def column(df, rows, col_name) -> np.ndarray:
    """Collect a column of ``df`` as an array, aligned with ``rows`` by id."""
    values_by_id = dict(to_sorted_tuples(df, "id", col_name))
    return np.array([values_by_id[row["id"]] for row in rows])


def assert_converged(points, labels, k):
    assert sorted(set(labels)) == list(range(k))
    assert (
        nearest_centroid_fraction(points, labels, cluster_means(points, labels))
        >= 0.995
    )


def assert_assignment(result, rows):
    points = build_feature_matrix(rows)[0]
    labels = column(result, rows, "cluster")
    assert result.count() == len(rows)
    assert_converged(points, labels, 9)
    assert list(column(result, rows, "cluster_size")) == list(
        np.bincount(labels)[labels]
    )
    centroid_distances = np.linalg.norm(
        points - cluster_means(points, labels)[labels], axis=1
    )
    np.testing.assert_allclose(
        column(result, rows, "center_distance"), centroid_distances, atol=0.05
    )


def test_sessions_are_assigned_to_nearest_centroid(spark, filled_dir):
    rows = records(filled_dir, "stored_activities")
    assert_assignment(clustering.kmeans_assign(spark, filled_dir), rows)


def test_centroids_match_cluster_means(spark, filled_dir):
    points, feature_names = build_feature_matrix(
        records(filled_dir, "stored_activities")
    )
    centroid_rows = clustering.kmeans_centers(spark, filled_dir).collect()
    assert len(centroid_rows) == 9 * len(feature_names)
    values = {(row.cluster, row.feature): row.value for row in centroid_rows}
    centroids = np.array(
        [[values[cluster, name] for name in feature_names] for cluster in range(9)]
    )
    labels = pairwise_distances(points, centroids).argmin(axis=1)
    assert (
        np.linalg.norm(centroids - cluster_means(points, labels), axis=1).max() <= 0.05
    )
    assert {(r.cluster, r.cluster_size) for r in centroid_rows} == set(
        enumerate(np.bincount(labels))
    )


def test_cluster_counts_exclude_imputed_values(spark, filled_dir):
    rows = records(filled_dir, "stored_activities")
    clusters = sorted(clustering.kmeans_cluster_counts(spark, filled_dir).collect())
    centroids = np.array([cluster.center for cluster in clusters])
    labels = pairwise_distances(build_feature_matrix(rows)[0], centroids).argmin(axis=1)
    assert [cluster.cluster for cluster in clusters] == list(range(9))
    for name in rows[0]:
        non_null_counts = np.bincount(labels, [row[name] is not None for row in rows])
        assert [cluster[f"n_{name}"] for cluster in clusters] == list(non_null_counts)


def test_elbow_inertia_is_close_to_best_of_multiple_restarts(spark, filled_dir):
    points = build_feature_matrix(records(filled_dir, "stored_activities"))[0]
    inertia_by_k = dict(to_sorted_tuples(clustering.kmeans_elbow(spark, filled_dir)))
    assert list(inertia_by_k) == list(range(1, 15))
    assert inertia_by_k[1] == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())
    assert max(inertia_by_k.values()) == inertia_by_k[1]
    for k in (2, 6, 14):
        assert inertia_by_k[k] <= 1.1 * min(
            brute_force.inertia(points, k, seed) for seed in range(6)
        )


def test_fewer_distinct_sessions_than_clusters(spark, tmp_path):
    rows = [
        {"id": n, "athlete": 1, "distance": [0.1, 0.7, 9.3][n % 3]} for n in range(40)
    ]
    data_dir = write_dataset(tmp_path, {"stored_activities": rows})
    inertia_by_k = dict(to_sorted_tuples(clustering.kmeans_elbow(spark, data_dir)))
    assert inertia_by_k[2] > 0 and [inertia_by_k[k] for k in range(3, 15)] == [0] * 12
    assignments = clustering.kmeans_assign(spark, data_dir)
    assert set(to_sorted_tuples(assignments, "cluster", "cluster_size")) == {
        (0, 14),
        (1, 13),
        (2, 13),
    }


def test_fits_separate_model_per_athlete(spark, filled_dir):
    results_by_id = {
        row.id: row
        for row in clustering.kmeans_per_athlete(spark, filled_dir).collect()
    }
    stored_rows = records(filled_dir, "stored_activities")
    for rows in brute_force.group_by(stored_rows, lambda row: row["athlete"]).values():
        points, actual = build_feature_matrix(rows)[0], [
            results_by_id.pop(row["id"]) for row in rows
        ]
        labels = np.array([row.cluster for row in actual])
        k = min(9, len(np.unique(points, axis=0)))
        assert {row.k for row in actual} == {k}
        assert_converged(points, labels, k)
        assert [row.cluster_size for row in actual] == list(np.bincount(labels)[labels])
    assert not results_by_id


def test_new_sessions_are_assigned_to_existing_clusters(spark, filled_dir):
    stored_rows = records(filled_dir, "stored_activities")
    fetched_rows = brute_force.get_new_activities(filled_dir)
    new_rows = [
        row | {"distance": row["distance"] and row["distance"] / 1000}
        for row in fetched_rows
    ]
    result = clustering.kmeans_label_new_sessions(spark, filled_dir).cache()
    assert result.count() == len(stored_rows) + len(new_rows)
    assert (
        column(result, new_rows, "is_new").all()
        and not column(result, stored_rows, "is_new").any()
    )
    points = build_feature_matrix(stored_rows)[0]
    labels = column(result, stored_rows, "cluster")
    assert_converged(points, labels, 9)
    new_points = build_feature_matrix(stored_rows, new_rows)[0]
    centroids = cluster_means(points, labels)
    assert (
        nearest_centroid_fraction(
            new_points, column(result, new_rows, "cluster"), centroids
        )
        >= 0.99
    )


def test_tuning_selects_k_and_radius_at_knee_points(spark, data_dir, tmp_path):
    rows = records(data_dir, "stored_activities")
    result = tune_and_cluster(load_stored_activities(spark, data_dir), tmp_path)
    costs, k_distances = (
        np.array(to_sorted_tuples(read_published(spark, tmp_path / name)))[:, 1]
        for name in ("elbow", "k_distances")
    )
    elbow_idx, knee_idx = (
        (np.linspace(y[0], y[-1], len(y)) - y).argmax() for y in (costs, k_distances)
    )
    assert set(to_sorted_tuples(result, "k", "radius")) == {
        (elbow_idx + 1, k_distances[knee_idx] + 1e-6)
    }
    assert len(costs) == 14 and {-1, 0} < set(column(result, rows, "cluster_dbscan"))
    assert_converged(
        build_feature_matrix(rows)[0], column(result, rows, "cluster"), elbow_idx + 1
    )


def test_explicit_parameters_override_tuning(spark, odd_dir, tmp_path):
    result = tune_and_cluster(
        load_stored_activities(spark, odd_dir), tmp_path, k=16, radius=999, min_points=1
    )
    assert set(to_sorted_tuples(result, "k", "radius", "cluster_dbscan")) == {
        (16, 999, 0)
    }


@pytest.mark.parametrize(
    "query",
    [
        clustering.tune_session_clusters,
        clustering.session_clustering,
        clustering.kmeans_cluster_counts,
        clustering.kmeans_per_athlete,
        clustering.kmeans_label_new_sessions,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
