"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np

from lapwise import schemas
from lapwise.clustering.features import METRICS
from tests.support import records


def title_part(row: dict, index: int) -> str | None:
    parts = [] if row["name"] is None else row["name"].split(" - ")
    return parts[index] if index < len(parts) else None


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_new_activities(data_dir) -> list[dict]:
    existing_rows = records(data_dir, "sync_ledger") + records(
        data_dir, "stored_activities"
    )
    seen_ids = {row["id"] for row in existing_rows}
    new_rows = []
    for row in sorted(
        records(data_dir, "activity_feed"), key=lambda row: row["arrival"]
    ):
        if row["id"] not in seen_ids:
            seen_ids.add(row["id"])
            new_rows.append(row)
    return new_rows


def parse_local_timestamp(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_csv_records(content: str) -> list[dict]:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    lines = [
        line
        for line in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
        if line
    ]
    return [dict(reversed(list(zip(lines[0], line)))) for line in lines[1:]]


def typed(text: str | None, data_type):
    if not text or data_type == schemas.STRING:
        return text or None
    if data_type == schemas.BOOLEAN:
        return {"True": True, "False": False}.get(text)
    try:
        number = Decimal(text)
    except ArithmeticError:
        return None
    if not number.is_finite():
        return None
    if data_type == schemas.DOUBLE:
        return float(number)
    bound = 2**31 if data_type == schemas.INT else 2**63
    return int(number) if number == int(number) and -bound <= number < bound else None


def read_device_rows(data_dir) -> list[dict]:
    rows = []
    for file in sorted(
        records(data_dir, "device_files"), key=lambda file: file["file_name"]
    ):
        name = file["file_name"]
        date = parse_local_timestamp([*name.split("_"), ""][1].replace(".csv", ""))
        content = file["content"] if name.endswith(".csv") else ""
        for row_no, record in enumerate(parse_csv_records(content)):
            values = {
                f.name: typed(record.get(f.name), f.dataType)
                for f in schemas.DEVICE_LAP
            }
            metadata = {
                "row_index": len(rows),
                "file_name": name,
                "row_no": row_no,
                "date": date,
            }
            rows.append(metadata | values)
    return rows


def build_feature_matrix(train_rows: list[dict], rows: list[dict] | None = None):
    """Return dense features for ``rows`` (TF-IDF, then standardized metrics) and their names."""

    def count_tokens(row: dict) -> Counter:
        text = title_part(row, 3)
        return Counter(re.findall(r"\w\w+", ("None" if text is None else text).lower()))

    rows = train_rows if rows is None else rows
    doc_freq = Counter(token for row in train_rows for token in count_tokens(row))
    vocabulary = sorted(doc_freq)
    idf = (
        np.log(
            (1 + len(train_rows)) / (1 + np.array([doc_freq[t] for t in vocabulary]))
        )
        + 1
    )
    tfidf = (
        np.array(
            [[counts[t] for t in vocabulary] for counts in map(count_tokens, rows)]
        )
        * idf
    )
    columns = [tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)]
    for metric in METRICS:
        observed = [row[metric] for row in train_rows if row[metric] is not None]
        mean = np.mean(observed) if observed else 0
        std = np.std(observed + [mean] * (len(train_rows) - len(observed)))
        deviations = np.array(
            [0 if row[metric] is None else row[metric] - mean for row in rows]
        )
        columns.append(deviations / std if len(set(observed)) > 1 else 0 * deviations)
    return np.column_stack(columns), vocabulary + METRICS


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(others - point, axis=1) for point in points])


def k_distances(points: np.ndarray, k: int) -> list[float | None]:
    if len(points) < k:
        return [None] * len(points)
    return list(np.sort(pairwise_distances(points, points))[:, k - 1])


def dbscan(points: np.ndarray, radius: float, min_points: int) -> list[tuple[int, str]]:
    """Return each point's cluster label and role (core, border or noise), given points in id order."""
    adjacency = pairwise_distances(points, points) <= radius + 1e-12
    is_core = adjacency.sum(axis=1) >= min_points
    core_labels = {}
    for seed in np.flatnonzero(is_core):
        if seed not in core_labels:
            core_labels[seed], stack = len(set(core_labels.values())), [seed]
            while stack:
                for core in np.flatnonzero(adjacency[stack.pop()] & is_core):
                    if core not in core_labels:
                        core_labels[core] = core_labels[seed]
                        stack.append(core)
    adjacent_labels = [
        [core_labels[core] for core in np.flatnonzero(row & is_core)]
        for row in adjacency
    ]
    return [
        (min(labels), "core" if core else "border") if labels else (-1, "noise")
        for labels, core in zip(adjacent_labels, is_core)
    ]


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def nearest_centroid_fraction(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> float:
    distances = pairwise_distances(points, centroids)
    return np.mean(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
    )


def inertia(points: np.ndarray, k: int, seed: int) -> float:
    """Return the k-means inertia after running Lloyd's algorithm from ``k`` random points."""
    centroids = np.random.default_rng(seed).permutation(points)[:k]
    for _ in range(25):
        labels = pairwise_distances(centroids, points).argmin(axis=0)
        centroids = cluster_means(points, np.unique(labels, return_inverse=True)[1])
    return (pairwise_distances(centroids, points).min(axis=0) ** 2).sum()
