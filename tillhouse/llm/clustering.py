"""K-means in exact integer arithmetic, with a LAESA pivot table (Micó, Oncina and Vidal, 1994).

Each vector is materialized once with its distances to a few fixed pivots. By the triangle
inequality, the distance between a vector and a centroid is at least the difference of their
distances to any pivot. Each iteration evaluates centroids in order of this lower bound, and stops
as soon as the bound exceeds the best distance found.

An iteration scans the materialized table once. Each task emits one partial sum per centroid, so no
vectors are shuffled and cluster size skew has no effect. The driver holds only centroids and pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    get,
    lit,
    posexplode,
    sha2,
)

from tillhouse.llm.vectors import as_lists, as_matrix, filter_finite_vectors
from tillhouse.sources.storage import Materializer, materialize, scratch_tables

# Up to this norm, the squared distance between any two integer vectors fits in 64 bits.
MAX_VECTOR_NORM = 1.5e9

_CELLS_PER_BATCH = 1 << 20
_CANDIDATES_PER_PIVOT = 4
# Upper bound on the relative error from storing pivot distances as float32.
_ROUNDING_TOLERANCE = 2.0**-22
_EXACT_SUM_TYPE = "decimal(38,0)"
_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long, n_measured int"


@dataclass(frozen=True)
class Clustering:
    """The result of ``cluster_vectors``.

    ``members`` has ``vec_id``, ``cluster``, the squared ``distance`` and ``n_measured``, the number
    of centroids not pruned by the pivots. ``clusters`` has ``cluster``, ``centroid``, ``size`` and
    ``inertia``, the sum of its members' squared distances as a decimal.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    k: int,
    rounds: int = 10,
    seed: int = 0,
    scale: float = 1024,
    pivots: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Cluster vectors with ``dimension`` components, each quantized to ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
    and updates each centroid to the floor of its members' mean. Empty clusters keep their centroid.
    The result is the same on any Spark cluster and for any number of ``pivots``.

    Vectors that are null, have the wrong dimension or contain a null or non-finite component are
    dropped. Duplicate rows and ids all count, and null ids are chosen last for initialization.
    With fewer than ``k`` vectors there are as many clusters as vectors, so none for an empty table.
    Other columns are ignored. A scaled vector with a norm above ``MAX_VECTOR_NORM`` raises an error.
    """
    if min(dimension, k, pivots) < 1 or rounds < 0:
        raise ValueError(
            "dimension, k and pivots must be at least 1, and rounds at least 0"
        )
    spark = vectors.sparkSession
    valid_df = filter_finite_vectors(vectors, id_col, vector_col).where(
        F.size("vector") == dimension
    )
    with scratch_tables(spark) as store:
        sample = _sample_vectors(
            valid_df, seed, max(k, pivots * _CANDIDATES_PER_PIVOT), store
        )
        sample = _to_integers(
            np.array(sample, np.float64).reshape(-1, dimension), scale
        )
        centroids = Centroids(sample[:k], _select_farthest_pivots(sample, pivots))
        points_df = store(
            _build_pivot_distance_table(valid_df, centroids.pivots, scale)
        )
        for _ in range(rounds):
            updated_points = _update_centroids(points_df, centroids)
            if np.array_equal(updated_points, centroids.points):
                break
            centroids = Centroids(updated_points, centroids.pivots)
        members_df = materialize(_assign_clusters(points_df, centroids))

    cluster_ids = np.arange(len(centroids.points), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": cluster_ids, "centroid": as_lists(centroids.points)}
    )
    totals_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.sum(col("distance").cast(_EXACT_SUM_TYPE)).alias("inertia"),
    )
    clusters_df = (
        spark.createDataFrame(centroid_table)
        .join(totals_df, "cluster", "left")
        .fillna(0)
    )
    return Clustering(members_df, materialize(clusters_df))


def assign_vectors(
    vectors: DataFrame,
    clusters: DataFrame,
    scale: float = 1024,
    pivots: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign new vectors to the ``clusters`` of a ``Clustering`` in one scan, without a shuffle.

    The result has the schema of ``Clustering.members``. ``scale`` must match the value used for
    clustering, and ``clusters`` may be any subset. Quantization, filtering and tie-breaking follow
    ``cluster_vectors``. The result is empty if there are no clusters.
    """
    if pivots < 1:
        raise ValueError("pivots must be at least 1")
    # Collects at most k rows to the driver, one per cluster.
    cluster_rows = sorted(clusters.select("cluster", "centroid").collect())
    if not cluster_rows:
        return vectors.sparkSession.createDataFrame([], _MEMBERS_SCHEMA)
    cluster_ids, points = zip(*cluster_rows)
    points = np.array(points, np.int64)
    centroids = Centroids(points, _select_farthest_pivots(points, pivots))
    valid_df = filter_finite_vectors(vectors, id_col, vector_col).where(
        F.size("vector") == points.shape[1]
    )
    members_df = _assign_clusters(
        _build_pivot_distance_table(valid_df, centroids.pivots, scale), centroids
    )
    return members_df.withColumn(
        "cluster", get(lit(np.array(cluster_ids, np.int32)), "cluster")
    )


class Centroids:
    """The centroids of one iteration, and their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray) -> None:
        self.points, self.pivots = points, pivots
        self._to_pivots = pivot_distances(points, pivots)

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to each centroid."""
        bounds = np.zeros((len(to_pivots), len(self.points)))
        for vector_distances, centroid_distances in zip(to_pivots.T, self._to_pivots.T):
            np.maximum(
                bounds,
                np.abs(vector_distances[:, None] - centroid_distances),
                out=bounds,
            )
        return bounds - _ROUNDING_TOLERANCE * (
            to_pivots.max(axis=1)[:, None] + self._to_pivots.max(axis=1)
        )

    def assign(
        self, points: np.ndarray, to_pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, squared distance and evaluated centroid count."""
        bounds = self.lower_bounds(to_pivots)
        nearest, n_measured = np.zeros((2, len(points)), np.int32)
        min_distance = np.full(len(points), np.iinfo(np.int64).max)
        active = np.arange(len(points))
        for candidates in np.argsort(bounds, axis=1).T:
            active = active[
                bounds[active, candidates[active]] <= np.sqrt(min_distance[active])
            ]
            if not len(active):
                break
            candidate = candidates[active]
            distance = _squared_distances(points[active], self.points[candidate])
            wins_tie = (distance == min_distance[active]) & (
                candidate < nearest[active]
            )
            is_better = (distance < min_distance[active]) | wins_tie
            nearest[active[is_better]], min_distance[active[is_better]] = (
                candidate[is_better],
                distance[is_better],
            )
            n_measured[active] += 1
        return nearest, min_distance, n_measured

    def assign_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ids, vectors and ``assign`` results for bounded chunks of the pivot table."""
        chunk_size = math.ceil(_CELLS_PER_BATCH / max(self.points.shape))
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            points = as_matrix(chunk["point"], np.int64)
            to_pivots = as_matrix(chunk["to_pivots"], np.float64)
            yield chunk["vec_id"], points, self.assign(points, to_pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    distances = np.empty((len(points), len(pivots)))
    for column, pivot in enumerate(pivots):
        distances[:, column] = np.sqrt(_squared_distances(points, pivot))
    return distances


def _squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    differences = points - other_points
    return np.einsum("ij,ij->i", differences, differences)


def _to_integers(vectors: np.ndarray, scale: float) -> np.ndarray:
    points = np.floor(vectors * scale)
    if (np.linalg.norm(points, axis=1) > MAX_VECTOR_NORM).any():
        raise ValueError(
            "a vector is too long for exact 64-bit distances; lower the scale"
        )
    return points.astype(np.int64)


def _sample_vectors(
    df: DataFrame, seed: int, count: int, store: Materializer
) -> list[list[float]]:
    """Return the first ``count`` vectors, ordered by a seeded hash of their ids."""
    hashed_df = df.withColumn("lot", sha2(concat(lit(f"{seed}:"), "vec_id"), 256))
    sort_keys = asc_nulls_last("lot"), "vector"
    sample_df = store(hashed_df.orderBy(*sort_keys).limit(count))
    return [row.vector for row in sample_df.orderBy(*sort_keys).take(count)]


def _select_farthest_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct pivots by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_distances(candidates, candidates[selected[-1]])
        )
    return candidates[selected]


def _build_pivot_distance_table(
    df: DataFrame, pivots: np.ndarray, scale: float
) -> DataFrame:
    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_integers(as_matrix(batch["vector"], np.float64), scale)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "point": as_lists(points.astype(np.int32)),
                    "to_pivots": as_lists(
                        pivot_distances(points, pivots).astype(np.float32)
                    ),
                }
            )

    return df.mapInArrow(
        compute_distances, "vec_id long, point array<int>, to_pivots array<float>"
    )


def _update_centroids(points_df: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one k-means iteration and return the updated centroid coordinates."""
    k, dimension = centroids.points.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimension), np.int64)
        sizes = np.zeros(k, np.int64)
        for _, points, (nearest, _, _) in centroids.assign_rows(batches):
            np.add.at(sums, nearest, points)
            sizes += np.bincount(nearest, minlength=k)
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": nonempty,
                "size": sizes[nonempty],
                "sums": as_lists(sums[nonempty]),
            }
        )

    partial_sums_df = points_df.mapInArrow(
        sum_partition, "cluster long, size long, sums array<long>"
    )
    totals_df = (
        partial_sums_df.select(
            "cluster", "size", posexplode("sums").alias("component", "total")
        )
        .groupBy("cluster", "component")
        .agg(F.sum(col("total").cast(_EXACT_SUM_TYPE)), F.sum("size"))
    )
    updated_points = centroids.points.copy()
    for cluster, component, total, size in totals_df.collect():
        updated_points[cluster, component] = int(total) // size
    return updated_points


def _assign_clusters(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, assignments in centroids.assign_rows(batches):
            yield pa.record_batch(
                [ids, *assignments], ["vec_id", "cluster", "distance", "n_measured"]
            )

    return points_df.mapInArrow(assign_partition, _MEMBERS_SCHEMA)
