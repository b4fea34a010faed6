"""Tests for k-distances and DBSCAN against a brute-force pairwise reference."""

import numpy as np
import pytest
from lapwise.clustering.components import connected_components
from lapwise.clustering.dbscan import with_density_clusters
from lapwise.clustering.neighbours import with_k_distance
from lapwise.queries import clustering
from tests import brute_force
from tests.support import assert_rows, records, to_sorted_tuples


def apply_by_group(data_dir, group_col, func) -> dict:
    """Apply ``func`` to the feature vectors of each group and return the results keyed by id."""
    rows = sorted(records(data_dir, "stored_activities"), key=lambda row: row["id"])
    features = brute_force.build_feature_matrix(rows)[0] if rows else None
    groups = brute_force.group_by(range(len(rows)), lambda n: rows[n].get(group_col))
    return {
        rows[n]["id"]: result
        for indices in groups.values()
        for n, result in zip(indices, func(features[indices]))
    }


def assert_k_distances(actual_df, data_dir, group_col):
    expected = apply_by_group(
        data_dir, group_col, lambda points: brute_force.k_distances(points, 10)
    )
    assert_rows(
        actual_df.drop("athlete"),
        [{"id": n, "k_distance": d} for n, d in expected.items()],
    )


def assert_clusters(actual_df, data_dir, group_col, radius=2.0):
    expected = apply_by_group(
        data_dir, group_col, lambda points: brute_force.dbscan(points, radius, 5)
    )
    assert to_sorted_tuples(actual_df.drop("athlete")) == sorted(
        (n, *result) for n, result in expected.items()
    )


def test_k_distance_per_athlete_matches_brute_force(spark, any_dir):
    assert_k_distances(
        clustering.kth_neighbor_distance(spark, any_dir), any_dir, "athlete"
    )


def test_k_distance_curve_sorts_non_null_distances(spark, any_dir):
    distances = apply_by_group(
        any_dir, "athlete", lambda points: brute_force.k_distances(points, 10)
    )
    sorted_distances = sorted(
        distance for distance in distances.values() if distance is not None
    )
    expected = [
        {"position": n, "k_distance": distance}
        for n, distance in enumerate(sorted_distances)
    ]
    assert_rows(clustering.k_distance_curve(spark, any_dir), expected)


def test_dbscan_per_athlete_matches_brute_force(spark, any_dir):
    assert_clusters(clustering.dbscan_per_athlete(spark, any_dir), any_dir, "athlete")


def test_dbscan_all_sessions_matches_brute_force(spark, any_dir):
    assert_clusters(clustering.dbscan_all_sessions(spark, any_dir), any_dir, None)


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_are_labelled_by_min_node_id(spark, task_edges):
    path = np.random.default_rng(6).permutation(300).tolist()
    edges = [
        *zip(path, path[1:]),
        *((1200, n) for n in range(1000, 1200)),
        (-5, 900),
        (800, 800),
    ]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    expected = {
        **dict.fromkeys(path, 0),
        **dict.fromkeys(range(1000, 1201), 1000),
        -5: -5,
        900: -5,
    }
    assert to_sorted_tuples(connected_components(edges_df, task_edges)) == sorted(
        expected.items()
    )
