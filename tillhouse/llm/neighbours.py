"""Approximate nearest neighbour search with binary quantization and error-bounded reranking.

Queries are split into blocks and the index into shards, and each (block, shard) pair forms a tile.
A task holds one block in memory and streams over the shard. The codes give a lower bound on each
distance, and a vector is reranked only if that bound is within the query's current k-th distance.
Each task emits only the top k per query, which avoids shuffling all pairs or broadcasting queries.

The codes cannot distinguish near-duplicates, so all of them become candidates for a nearby query.
A matrix product prunes those in bulk, and only the remaining distances are summed in a fixed order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.bit_codes import QuantizedVectors, DistanceEstimator, Quantizer
from tillhouse.llm.corpus import chunks
from tillhouse.llm.vectors import as_matrix, filter_finite_vectors
from tillhouse.llm.words import run_starts
from tillhouse.operators.frames import union_feeds
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialize, scratch_tables

CENTRE_SAMPLE_SIZE = 256
# Approximate number of vector components per query block, e.g. 65,536 queries of dimension 64.
BLOCK_COMPONENTS = 1 << 22

_QUERIES_PER_BATCH = 1 << 10
_COMPONENTS_PER_BATCH = 1 << 16
# Once a query's candidates exceed this fraction of a chunk, a dense matrix product is cheaper.
_DENSE_FRACTION = 1 / 64
_TILE_KEY = ["tile", "dimension"]
_NEIGHBOURS_SCHEMA = "query_id long, query_hash long, vec_id long, score double"
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebook:
    """Quantization parameters per vector dimension. Dimensions without a centre use the origin."""

    centres: Mapping[int, np.ndarray]
    min_bits: int
    seed: int

    def quantizer(self, dimension: int) -> Quantizer:
        """Return the quantizer for vectors of the given dimension."""
        return Quantizer(
            self.centres.get(dimension, np.zeros(dimension)), self.min_bits, self.seed
        )


@dataclass(frozen=True)
class VectorIndex:
    """Quantized vectors and the codebook used to encode them.

    ``rows`` has ``vec_id``, ``vector``, ``dimension``, ``signs``, ``radius`` and ``alignment``.
    For repeated searches or incremental appends, persist it in a ``stored_index.StoredIndex``.
    """

    rows: DataFrame
    codebook: Codebook


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    centre_sample: int = CENTRE_SAMPLE_SIZE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index by quantizing every valid vector.

    Only the centre is fitted, on ``centre_sample`` rows sampled by hash. It is their median, for
    robustness to outliers. Rows with a null id are dropped, as are vectors that are null, empty or
    zero or contain a null or non-finite component. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    with scratch_tables(valid_df.sparkSession) as store:
        sample = store(
            valid_df.orderBy(xxhash64("vec_id", "vector")).limit(centre_sample)
        )
        sample = sorted((row.vector for row in sample.collect()), key=len)
    centres = {
        dim: np.median(list(group), axis=0) for dim, group in groupby(sample, len)
    }
    return code_vectors(vectors, Codebook(centres, min_bits, seed), id_col, vector_col)


def code_vectors(
    vectors: DataFrame,
    codebook: Codebook,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index with an existing codebook, filtering vectors as ``build_index`` does.

    The bounds hold for any centre, so drift from the fitted data only makes searches slower.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in chunks(batch, "vector")):
            for dimension in chunk["dimension"].unique().to_pylist():
                group = chunk.filter(pc.equal(chunk["dimension"], dimension))
                codes = codebook.quantizer(dimension).encode(
                    as_matrix(group["vector"], np.float64)
                )
                columns = [
                    *group.columns,
                    pa.array(map(bytes, codes.signs)),
                    *codes[1:],
                ]
                yield pa.record_batch(
                    columns, [*group.schema.names, *QuantizedVectors._fields]
                )

    schema = f"{valid_df.schema.toDDL()}, signs binary, radius double, alignment float"
    return VectorIndex(valid_df.mapInArrow(encode, schema), codebook)


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    margin: float = 3.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact Euclidean distance in double precision, and ties go to the smaller id. A
    true neighbour is missed only if its distance is overestimated by ``margin`` standard errors,
    which at 3 affects fewer than 0.2% of them. An infinite margin gives an exact, brute-force
    search.

    A query of any dimension is compared with all index rows of that dimension, except those with
    its own id. If there are fewer than ``k``, all are returned. Duplicate index rows are returned
    separately. Queries are deduplicated, and distinct vectors that share an id are ranked
    independently. Queries that ``build_index`` would drop return no rows, as does an empty index.
    """
    if k < 1 or margin < 0:
        raise ValueError("k must be at least 1, and margin at least 0")
    queries = materialize(_filter_valid_vectors(queries, id_col, vector_col).distinct())
    query_size = greatest("dimension", lit(k))
    n_blocks = max(
        math.ceil((queries.agg(F.sum(query_size)).first()[0] or 0) / BLOCK_COMPONENTS),
        1,
    )
    n_shards = math.ceil(get_shuffle_partitions(queries.sparkSession) / n_blocks)

    # Salt the shard key with the input partition id, so that even duplicate rows are spread out.
    shard = pmod(xxhash64("vec_id", spark_partition_id()), lit(n_shards)).cast("int")
    shard_tiles = sequence(col("shard"), lit(n_blocks * n_shards - 1), lit(n_shards))
    first_tile = pmod("query_hash", lit(n_blocks)).cast("int") * n_shards
    queries = queries.withColumn("query_hash", xxhash64("vec_id", "vector"))
    tiles_df = union_feeds(
        queries.withColumn(
            "tile", explode(sequence(first_tile, first_tile + n_shards - 1))
        ),
        index.rows.withColumn("shard", shard).withColumn("tile", explode(shard_tiles)),
    )
    tiles_df = tiles_df.drop("shard").repartitionById(n_blocks * n_shards, "tile")
    tiles_df = tiles_df.sortWithinPartitions(*_TILE_KEY, isnull("query_hash"), "vec_id")
    top_k_df = tiles_df.mapInArrow(
        partial(_search_tiles, index.codebook, k, margin), _NEIGHBOURS_SCHEMA
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        "score", "vec_id"
    )
    ranked_df = top_k_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    margin: float = 3.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Compute recall@k per ``query_id``, returning ``n_true``, ``n_found`` and ``recall``.

    The ground truth comes from a brute-force search, so pass only a sample of queries.
    Queries with no neighbours are omitted, and those that share an id are aggregated together.
    """
    exact_df, approx_df = (
        find_neighbours(index, queries, k, search_margin, id_col, vector_col).drop(
            "rank"
        )
        for search_margin in (math.inf, margin)
    )
    flag_cols = "in_true", "in_found"
    union_df = union_feeds(
        *(df.withColumn(c, lit(1)) for df, c in zip((exact_df, approx_df), flag_cols))
    )
    pairs_df = union_df.groupBy(*exact_df.columns).agg(
        *(count(c).alias(c) for c in flag_cols)
    )
    counts_df = pairs_df.groupBy("query_id").agg(
        F.sum("in_true").alias("n_true"), F.sum(least(*flag_cols)).alias("n_found")
    )
    return counts_df.withColumn("recall", col("n_found") / col("n_true"))


def _filter_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    valid_df = filter_finite_vectors(table, id_col, vector_col).where(
        "vec_id IS NOT NULL"
    )
    valid_df = valid_df.where(exists("vector", lambda component: component != 0))
    return valid_df.withColumn("dimension", size("vector"))


def _search_tiles(
    codebook: Codebook, k: int, margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tile of a sorted partition. Within a tile, queries must precede index rows."""

    def iter_runs() -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEY]
            is_query = batch["query_hash"].is_valid().to_numpy(zero_copy_only=False)
            starts = run_starts(*keys, is_query).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield tuple(key[start] for key in keys), is_query[start], batch[
                    start:end
                ]

    for (_, dimension), tile_runs in groupby(iter_runs(), itemgetter(0)):
        query_batches, search = [], None
        for _, is_query, rows in tile_runs:
            if is_query:
                query_batches.append(rows)
            elif query_batches:
                quantizer = codebook.quantizer(int(dimension))
                search = search or BlockSearch(
                    pa.concat_batches(query_batches), quantizer, k, margin
                )
                for chunk in chunks(rows, "vector"):
                    search.scan(chunk)
        if search:
            yield search.found()


class BlockSearch:
    """Running top-k neighbours for a block of queries. Index rows must be scanned in id order."""

    def __init__(
        self, queries: pa.RecordBatch, quantizer: Quantizer, k: int, margin: float
    ) -> None:
        self._ids, self._hashes = (
            queries[name].to_numpy() for name in ("vec_id", "query_hash")
        )
        self._vectors = as_matrix(queries["vector"], np.float64)
        self._terms = quantizer.query_terms(self._vectors)
        self._quantizer = quantizer
        self._k = k
        self._margin = margin
        # Empty slots hold NaN, which sorts last and never compares below a bound.
        self._scores = np.full((len(queries), k), np.nan)
        self._nearest = np.full((len(queries), k), _SENTINEL_ID)
        self.measured = 0

    def scan(self, rows: pa.RecordBatch) -> None:
        """Update every query's top k with a batch of index rows."""
        rows = rows.filter(_is_tie_break_candidate(rows, self._k))
        signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        codes = QuantizedVectors(
            signs, rows["radius"].to_numpy(), rows["alignment"].to_numpy()
        )
        bound_terms = DistanceEstimator(codes, self._quantizer).terms(self._margin)
        ids = rows["vec_id"].to_numpy()
        vectors = as_matrix(rows["vector"], np.float64)
        get_exact_terms = cache(partial(self._quantizer.exact_terms, vectors))
        for start in range(0, len(self._ids), _QUERIES_PER_BATCH):
            # Skip queries that already have k exact matches, since later rows lose the tie-break.
            active = start + np.flatnonzero(
                self._scores[start : start + _QUERIES_PER_BATCH, -1] != 0
            )
            bounds = self._terms[active] @ bound_terms
            pending = self._ids[active, None] != ids
            if len(rows) > 2 * self._k and np.isnan(self._scores[active, -1]).any():
                # Rerank the rows with the lowest bounds first, to set a pruning threshold.
                shortlist = np.zeros_like(pending)
                best_idx = np.argpartition(bounds, 2 * self._k, axis=1)[
                    :, : 2 * self._k
                ]
                np.put_along_axis(shortlist, best_idx, True, axis=1)
                self.measured += np.count_nonzero(pending & shortlist)
                self._rerank(active, pending & shortlist, ids, vectors)
                pending &= ~shortlist
            pending &= self._within_reach(active, bounds)
            n_candidates = np.count_nonzero(pending, axis=1)
            self.measured += n_candidates.sum()
            dense_idx = np.flatnonzero(n_candidates > _DENSE_FRACTION * len(rows))
            if len(dense_idx):
                queries = active[dense_idx]
                pending[dense_idx] &= self._within_reach(
                    queries, self._terms[queries] @ get_exact_terms()
                )
            self._rerank(active, pending, ids, vectors)

    def found(self) -> pa.RecordBatch:
        """Return the neighbours found so far, one row per filled top-k slot."""
        query_idx, slot = np.nonzero(~np.isnan(self._scores))
        neighbours = {
            "vec_id": self._nearest[query_idx, slot],
            "score": self._scores[query_idx, slot],
        }
        return pa.record_batch(
            {
                "query_id": self._ids[query_idx],
                "query_hash": self._hashes[query_idx],
                **neighbours,
            }
        )

    def _within_reach(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return ~(bounds > self._scores[queries, -1:] ** 2)

    def _rerank(
        self,
        queries: np.ndarray,
        candidate_mask: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Compute exact distances for candidate (query, row) pairs and keep each query's top k."""
        query_idx, row_idx = np.divmod(np.flatnonzero(candidate_mask), len(ids))
        query_idx = queries[query_idx]
        scores = np.empty(len(row_idx))
        step = math.ceil(_COMPONENTS_PER_BATCH / vectors.shape[1])
        for pairs in (
            slice(start, start + step) for start in range(0, len(row_idx), step)
        ):
            squared_diffs = np.square(
                self._vectors[query_idx[pairs]] - vectors[row_idx[pairs]]
            )
            # Sum from left to right, so that equal vectors tie exactly on every machine.
            scores[pairs] = np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1])
        within_threshold = ~(scores > self._scores[query_idx, -1])
        query_idx, row_idx, scores = (
            query_idx[within_threshold],
            row_idx[within_threshold],
            scores[within_threshold],
        )

        updated = np.unique(query_idx)
        query_keys = np.concatenate([np.repeat(updated, self._k), query_idx])
        scores = np.concatenate([self._scores[updated].ravel(), scores])
        neighbour_ids = np.concatenate([self._nearest[updated].ravel(), ids[row_idx]])
        order = np.lexsort((neighbour_ids, scores, query_keys))
        top_k = order[run_starts(query_keys[order])[:, None] + np.arange(self._k)]
        self._scores[updated], self._nearest[updated] = (
            scores[top_k],
            neighbour_ids[top_k],
        )


def _is_tie_break_candidate(rows: pa.RecordBatch, k: int) -> np.ndarray:
    """Return a mask of the rows that can still win a tie-break among identical vectors.

    Only the k smallest ids other than a query's own can be in its top k.
    """
    vectors = as_matrix(rows["vector"], np.float64)
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((ids, rows["alignment"].to_numpy(), rows["radius"].to_numpy()))
    vectors, ids = vectors[order], ids[order]
    is_group_start = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    id_rank = np.cumsum(is_group_start | np.r_[True, ids[1:] != ids[:-1]])
    is_candidate = np.empty(len(rows), bool)
    is_candidate[order] = id_rank - np.maximum.accumulate(id_rank * is_group_start) <= k
    return is_candidate
