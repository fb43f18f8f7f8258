"""Compare binary-quantized nearest-neighbour search with brute force on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import VECTORS_SCHEMA, normalize_rows
from tests.support import make_df, get_physical_plan
from tillhouse.llm import jobs, neighbours
from tillhouse.llm.bit_codes import DistanceEstimator, Quantizer
from tillhouse.llm.neighbours import (
    BlockSearch,
    VectorIndex,
    build_index,
    find_neighbours,
)
from tillhouse.llm.vectors import as_lists


def distance(left: list[float], right: list[float]) -> float:
    total = 0.0
    for a, b in zip(left, right):
        total += (a - b) * (a - b)
    return math.sqrt(total)


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def filter_valid(records):
        non_null = [
            (i, tuple(v)) for i, v in records if i is not None and v and None not in v
        ]
        return [(i, v) for i, v in non_null if any(v) and all(map(math.isfinite, v))]

    result, rows = [], filter_valid(rows)
    for query_id, query in set(filter_valid(queries)):
        candidates = [(i, v) for i, v in rows if i != query_id and len(v) == len(query)]
        ranked = enumerate(
            sorted((distance(query, v), i) for i, v in candidates)[:k], 1
        )
        result += [(query_id, rank, vec_id, score) for rank, (score, vec_id) in ranked]
    return result


def test_cosine_estimates_are_unbiased_with_bounded_variance():
    rng = np.random.default_rng(0)
    # One component dominates the norm, which sign bits cannot capture without a rotation.
    vectors = rng.standard_normal((2, 64)) * np.r_[30, np.ones(63)]
    exact_cosine = vectors[0] @ vectors[1] / np.prod(np.linalg.norm(vectors, axis=1))
    errors = []
    for seed in range(400):
        quantizer = Quantizer(np.zeros(64), 128, seed)
        codes = quantizer.encode(vectors[:1])
        estimator = DistanceEstimator(codes, quantizer)
        estimate = estimator.cosines(vectors[1:] / np.linalg.norm(vectors[1]))
        errors.append((estimate.item() - exact_cosine) / estimator.spread.item())
    assert codes.signs.shape == (1, 16)
    assert abs(np.mean(errors)) < 0.15 and np.std(errors) < 1.1


def test_bounds_prune_most_exact_distance_computations():
    vectors = np.random.default_rng(1).standard_normal((20_000, 64))
    quantizer = Quantizer(np.zeros(64), 256, 0)
    ids = np.arange(len(vectors))
    codes = quantizer.encode(vectors)._asdict()
    codes["signs"] = list(map(bytes, codes["signs"]))
    rows = pa.record_batch(
        {"vec_id": ids, "query_hash": ids, "vector": as_lists(vectors), **codes}
    )
    search = BlockSearch(rows[:50], quantizer, 10, 3.0)
    for start in range(0, len(rows), 1000):
        search.scan(rows[start : start + 1000])
    actual = search.found()["vec_id"].to_numpy().reshape(50, 10)
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        for query in vectors[:50]
    ]
    assert (
        np.mean([np.isin(approx, exact) for approx, exact in zip(actual, expected)])
        >= 0.99
    )
    assert search.measured < 0.05 * 50 * len(vectors)


@pytest.mark.parametrize(
    "blur", [0, 1e-12, 1e-2], ids=["copies", "rounding", "near copies"]
)
@pytest.mark.parametrize("margin", [6, math.inf])
def test_queries_in_and_near_dense_cluster_match_brute_force(blur, margin):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 16))
    ids = np.arange(900) // 4
    vectors[::3] = vectors[0] + blur * vectors[::3]
    query_vecs = vectors[:40] + np.arange(40)[:, None] % 2 * 0.01 * rng.standard_normal(
        (40, 16)
    )
    quantizer = Quantizer(np.zeros(16), 256, 0)
    codes = quantizer.encode(vectors)._asdict()
    codes["signs"] = list(map(bytes, codes["signs"]))
    rows = pa.record_batch({"vec_id": ids, "vector": as_lists(vectors), **codes})
    query_ids = np.arange(40)
    queries = pa.record_batch(
        {"vec_id": query_ids, "query_hash": query_ids, "vector": as_lists(query_vecs)}
    )
    search = BlockSearch(queries, quantizer, 5, margin)
    for start in range(0, len(rows), 300):
        search.scan(rows[start : start + 300])
    actual = search.found().drop_columns("query_hash").to_pylist()
    expected = brute_force_knn(
        [*zip(ids, vectors.tolist())], [*enumerate(query_vecs.tolist())], 5
    )
    assert [tuple(row.values()) for row in actual] == [
        (q, *r) for q, _, *r in sorted(expected)
    ]


def test_nearest_neighbours_job_has_high_recall(spark, large_sample_dir):
    rows = (
        jobs.load(spark, large_sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(rows, [row for row in rows if row.vec_id % 100 == 0], 10)
    result = jobs.nearest_neighbours(spark, large_sample_dir)
    actual = sorted(result.collect())
    vectors = dict(rows)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert all(
        row.score == distance(vectors[row.query_id], vectors[row.vec_id])
        for row in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)
    assert not any(
        join in get_physical_plan(result) for join in ("Cartesian", "Broadcast")
    )


@pytest.mark.parametrize(
    "block_components", [1 << 22, 600], ids=["one block", "many blocks"]
)
def test_handles_edge_cases_ties_and_duplicates(
    spread_spark, monkeypatch, block_components
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", block_components)
    grid = np.random.default_rng(2).integers(-2, 3, (200, 5)) + 1000.0
    rows = [*enumerate([*grid.tolist(), *[[1000.0] * 5] * 100], -20)]
    rows += [
        (500, None),
        (501, []),
        (502, [0.0, -0.0]),
        (503, [1.0, None]),
        (None, [1.0, 1.0]),
    ]
    rows += [(504, [1.0, math.nan]), (505, [-math.inf, 1.0]), (506, [2.0**126, 1.0])]
    rows += [
        (507, [1.0, 2.0]),
        (507, [1.0, 2.0]),
        (508, [3.0, 4.0]),
        (508, [5.0, 2.0**-140]),
    ]
    rows += [(509, [7.0]), (510, [1.0] * 700), (511, [2.0] * 700)]
    conflicting_columns = {
        name: lit(name) for name in ("vector", "score", "tile", "a.b", "_0")
    }
    df = make_df(spread_spark, rows, VECTORS_SCHEMA).withColumns(conflicting_columns)
    actual = find_neighbours(
        build_index(df, centre_sample=20), df, k=7, margin=6
    ).collect()
    assert normalize_rows(actual) == normalize_rows(brute_force_knn(rows, rows, 7))


def test_reloaded_index_serves_new_queries(spark, tmp_path):
    rows = [
        *enumerate(
            np.random.default_rng(3).integers(1, 99, (300, 8)).astype(float).tolist()
        )
    ]
    index = build_index(make_df(spark, rows, VECTORS_SCHEMA))
    index.rows.write.parquet(str(tmp_path / "index"))
    reloaded = VectorIndex(spark.read.parquet(str(tmp_path / "index")), index.codebook)
    query_rows = [(1000, [0.1] * 8), (1001, [50.3] * 8)]
    queries = make_df(spark, query_rows, "name int, at array<double>")
    actual = find_neighbours(
        reloaded, queries, 3, id_col="name", vector_col="at"
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_knn(rows, query_rows, 3)
    )


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty = make_df(spark, [], VECTORS_SCHEMA)
    single = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors, queries in ((empty, single), (single, empty), (single, single)):
        assert find_neighbours(build_index(vectors), queries).collect() == []
