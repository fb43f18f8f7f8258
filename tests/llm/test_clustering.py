"""Test k-means with pivot-based pruning against brute force. Vectors here are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import VECTORS_SCHEMA, normalize_rows, sha256
from tests.support import make_df
from tillhouse.llm import jobs
from tillhouse.llm.clustering import Centroids, cluster_vectors, pivot_distances


def brute_force_kmeans(
    rows: list[tuple], dimension: int, k: int, rounds: int, seed: int
) -> tuple:
    """Run k-means on Python integers; return (id, cluster, squared distance) rows and centroids."""
    valid_rows = [
        (i, v) for i, v in rows if v and len(v) == dimension and None not in v
    ]
    valid_rows = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in valid_rows
        if all(map(math.isfinite, v))
    ]
    shuffled_rows = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled_rows[:k]]

    def find_nearest_centroid(point):
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        assignments = [
            (find_nearest_centroid(point)[0], point) for _, point in valid_rows
        ]
        for cluster_id in {cluster_id for cluster_id, _ in assignments}:
            members = [
                point for assigned_id, point in assignments if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in valid_rows
    ], centroids


def test_clustering_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.load(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    members, centroids = brute_force_kmeans(rows, 64, k=8, rounds=10, seed=3)
    inertia = Counter()
    for _, cluster_id, distance in members:
        inertia[cluster_id] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in members
    ]
    result_df = jobs.embedding_clusters(spark, sample_dir)
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]


@pytest.mark.parametrize("k, rounds, pivots", [(6, 4, 16), (9, 0, 1), (400, 1, 3)])
def test_handles_invalid_vectors_ties_and_duplicates(spread_spark, k, rounds, pivots):
    grid = np.random.default_rng(k).integers(-3, 4, (200, 3)) / 1024
    rows = [*enumerate([*grid.tolist(), *[[0.0, -0.0, -(2.0**-30)]] * 100], -20)]
    rows += [
        (500, None),
        (501, []),
        (502, [1.0] * 4),
        (503, [1.0, None, 1.0]),
        (None, [0.0] * 3),
    ]
    rows += [
        (504, [1.0, 1.0, math.nan]),
        (505, [math.inf] * 3),
        *[(7, [0.0, 0.0, 2.0**-9])] * 2,
    ]
    conflicting_cols = {
        name: lit(name) for name in ("vector", "cluster", "lot", "a.b", "_0")
    }
    vectors_df = make_df(spread_spark, rows, VECTORS_SCHEMA).withColumns(
        conflicting_cols
    )
    actual = cluster_vectors(vectors_df, 3, k, rounds, seed=1, pivots=pivots)
    members, centroids = brute_force_kmeans(rows, 3, k, rounds, seed=1)
    assert normalize_rows(
        actual.members.drop("n_measured").collect()
    ) == normalize_rows(members)
    sizes = Counter(cluster_id for _, cluster_id, _ in members)
    expected = [
        (cluster_id, centroid, sizes[cluster_id])
        for cluster_id, centroid in enumerate(centroids)
    ]
    assert sorted(map(tuple, actual.clusters.drop("inertia").collect())) == expected
    assert 0 in {size for _, _, size in expected} or rounds > 1


def test_pivots_prune_most_centroids_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (40, 64))
    points = np.repeat(centres, 50, axis=0) + rng.integers(-30, 30, (2000, 64))
    centroids = Centroids(centres, points[::250])
    cluster_ids, _, n_measured = centroids.assign(
        points, pivot_distances(points, centroids.pivots)
    )
    assert (
        cluster_ids.tolist() == np.repeat(range(40), 50).tolist()
        and n_measured.mean() < 1.5
    )


def test_rounded_pivot_distances_preserve_tie_breaking():
    points = np.arange(10**9 - 500, 10**9 + 500)[:, None]
    centroids = Centroids(points[::-2], np.array([[-(10**9)]]))
    rounded_distances = (
        pivot_distances(points, centroids.pivots).astype(np.float32).astype(np.float64)
    )
    cluster_ids, _, _ = centroids.assign(points, rounded_distances)
    assert (
        cluster_ids.tolist()
        == np.abs(points - centroids.points.T).argmin(axis=1).tolist()
    )


def test_large_magnitude_vectors_are_exact_or_rejected(spark):
    rows = [(1, [1e6]), (2, [-1e6]), (3, [999_999.0])]
    members_df = cluster_vectors(
        make_df(spark, rows, VECTORS_SCHEMA), 1, k=1, rounds=0
    ).members
    assert normalize_rows(members_df.drop("n_measured").collect()) == (
        normalize_rows(brute_force_kmeans(rows, 1, k=1, rounds=0, seed=0)[0])
    )
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_vectors(make_df(spark, [(1, [1e30])], VECTORS_SCHEMA), 1, k=1)


def test_empty_input_produces_no_clusters(spark):
    actual = cluster_vectors(make_df(spark, [], VECTORS_SCHEMA), 64, k=8)
    assert actual.members.collect() == actual.clusters.collect() == []
