"""Test reusing an index and centroids for new vectors, against plain Python on synthetic data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import VECTORS_SCHEMA, normalize_rows
from tests.llm.test_neighbours import brute_force_knn
from tests.support import crash, get_file_mtimes, make_df, get_physical_plan
from tillhouse.llm import bit_codes
from tillhouse.llm.clustering import assign_vectors
from tillhouse.llm.neighbours import build_index, find_neighbours, measure_recall
from tillhouse.llm.stored_index import StoredIndex
from tillhouse.sources import committed_table

CLUSTERS_SCHEMA = "cluster int, centroid array<long>"
INVALID_VECTORS = [(900, None), (901, []), (902, [1.0, None]), (903, [math.nan, 1.0])]


def make_integer_vectors(
    seed: int, count: int, first_id: int = 0, shift: int = 0
) -> list[tuple]:
    values = np.random.default_rng(seed).integers(1, 99, (count, 16)) + shift
    return [*enumerate(values.astype(float).tolist(), first_id)]


def test_stored_index_appends_batches_idempotently(spark, tmp_path, monkeypatch):
    base_rows = make_integer_vectors(0, 200)
    # Vectors far from the fitted centre, plus vectors whose dimension has no fitted centre.
    new_rows = [
        *make_integer_vectors(1, 100, 200, shift=500),
        (800, [1.0, 2.0]),
        (801, [2.0, 2.0]),
    ]
    stored = StoredIndex(spark, str(tmp_path))
    batch = make_df(spark, [*new_rows, *INVALID_VECTORS], VECTORS_SCHEMA)
    stored.write(
        build_index(
            make_df(spark, base_rows, "vec_id long, embedding array<double>"), seed=7
        )
    )
    initial_mtimes = get_file_mtimes(tmp_path)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(committed_table, "write_note", crash)
        stored.add(batch, 0)
    assert stored.read().rows.count() == len(base_rows)
    assert [stored.add(batch, 0), stored.add(batch, 0)] == [True, False]
    assert stored.add(batch.limit(0), 1)
    assert initial_mtimes.items() < get_file_mtimes(tmp_path).items()

    session = spark.newSession()
    query_rows = [*base_rows[:5], *new_rows[-7:]]
    index = StoredIndex(session, str(tmp_path)).read()
    actual = find_neighbours(
        index, make_df(session, query_rows, VECTORS_SCHEMA), k=5, margin=6
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_knn([*base_rows, *new_rows], query_rows, 5)
    )

    rotation = bit_codes._rotation
    monkeypatch.setattr(
        bit_codes, "_rotation", lambda size, bits, _: rotation(size, bits, 8)
    )
    with pytest.raises(RuntimeError, match="another rotation"):
        stored.read()


def test_measure_recall_matches_brute_force(spark):
    rows = [
        *make_integer_vectors(2, 1500),
        (0, [5.0] * 16),
        *[(5000, [6.0] * 16)] * 2,
        *INVALID_VECTORS,
    ]
    query_rows = [*rows[:30], *rows[-7:], (6000, [1.0])]
    # Use few bits and no margin so that the search misses some true neighbours.
    index = build_index(make_df(spark, rows, VECTORS_SCHEMA), 16)
    queries = make_df(spark, query_rows, VECTORS_SCHEMA)
    results = (
        brute_force_knn(rows, query_rows, 10),
        find_neighbours(index, queries, 10, 0).collect(),
    )
    exact, approx = (
        Counter((row[0], *row[2:]) for row in result) for result in results
    )
    n_true, n_found = (
        Counter(pair[0] for pair in pairs.elements())
        for pairs in (exact, exact & approx)
    )
    expected = [
        (query, n, n_found[query], n_found[query] / n) for query, n in n_true.items()
    ]
    assert n_found.total() < n_true.total()
    assert normalize_rows(
        measure_recall(index, queries, 10, 0).collect()
    ) == normalize_rows(expected)


def test_assigns_new_vectors_to_nearest_centroid(spark):
    # Clusters 4 and 9 share a centroid, and the first vector is equidistant from 2, 4 and 9.
    centroids = [(9, [0, 0]), (4, [0, 0]), (2, [8, 0]), (7, [-400, 300])]
    points = np.random.default_rng(3).integers(-400, 400, (300, 2)) / 4
    valid_rows = [
        (None, [1.0, 0.0]),
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        *enumerate(points.tolist(), 2),
    ]
    df = make_df(spark, [*valid_rows, *INVALID_VECTORS, (904, [1.0])], VECTORS_SCHEMA)
    df = df.withColumns({name: lit(name) for name in ("cluster", "vector", "point")})

    def find_nearest(vector: list[float]) -> tuple[int, int]:
        point = [math.floor(4 * x) for x in vector]
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, c)), n) for n, c in centroids
        )[::-1]

    assigned = assign_vectors(df, make_df(spark, centroids, CLUSTERS_SCHEMA), scale=4)
    actual = assigned.collect()
    expected = [(vec_id, *find_nearest(v)) for vec_id, v in valid_rows]
    assert normalize_rows(row[:3] for row in actual) == normalize_rows(expected)
    assert sum(row.n_measured for row in actual) < len(centroids) * len(actual)
    assert "hashpartitioning" not in get_physical_plan(assigned)

    empty_result = assign_vectors(df, make_df(spark, [], CLUSTERS_SCHEMA))
    assert empty_result.dtypes == assigned.dtypes and empty_result.collect() == []
    assert (
        assign_vectors(
            df.limit(0), make_df(spark, centroids, CLUSTERS_SCHEMA)
        ).collect()
        == []
    )
