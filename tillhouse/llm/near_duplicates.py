"""Near-duplicate detection with SuperMinHash LSH, verified on full shingle sets.

1. Documents are deduplicated by the SHA-256 of their words; only the smallest id of each proceeds.
2. LSH buckets with the same smallest member, the leader, are merged into one *candidate group*.
3. A task compares the group's members exactly, on their full shingle sets, and applies union-find.
   It emits a spanning forest rather than all pairs. Groups too large for a task are split into
   blocks.
4. Blocks of a group are compared with each other only where they still contain members of
   different components, so a very large group of near-duplicates takes linear work.
5. Before that, groups that are still oversized are split by prefix filtering on their members'
   rarest shingles. The filter is exact, and avoids further comparisons between texts that share
   only boilerplate or a template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    Corpus,
    arrow_schema,
    list_array,
    chunked_udf,
    to_utf8_bytes,
)
from tillhouse.llm.superminhash import compute_band_keys, compute_signatures
from tillhouse.llm.words import (
    HASH_MULTIPLIER,
    Words,
    mix64,
    numbered,
    concat_ranges,
    run_starts,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Materializer, materialize, scratch_tables

# A block holds about this many members or this many shingles, whichever limit is reached first.
BLOCK_MEMBERS = 400
BLOCK_SHINGLES = 400_000

_MATRIX_CELLS = 1 << 21
_SKETCH_SCHEMA = "n_shingles long, content binary, bands array<long>"
_MEMBER_COLUMNS = [*ROW_KEY, "n_shingles", "root"]


class ShingleSets(NamedTuple):
    """The concatenated shingle sets of a batch of texts, with each set's size in ``counts``.

    ``numbers`` are collision-free shingle ids, valid only within the batch. ``hashes`` are
    comparable across batches but may collide, so they are used only for candidate generation.
    """

    numbers: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. Words are split on ASCII whitespace and A-Z is lowercased; a text shorter than a
    shingle counts as one shingle. There are no false positives, and a pair with similarity ``s`` is
    missed with probability below ``(1 - s ** band_rows) ** bands``, by default 1.3e-7 at 0.8.

    Texts without words are never linked. Rows that share an id form one document, linked through
    any of its texts and kept or dropped together. Rows with a null id are never linked, have a null
    ``component_id`` and are kept. Texts are compared in full, without truncation.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    corpus = Corpus(docs, id_col, text_col)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sketch = chunked_udf(
        partial(_compute_sketches, shingle_words, bands, band_rows),
        _SKETCH_SCHEMA,
        "text",
    )
    with scratch_tables(corpus.spark) as store:
        sketches = corpus.rows.select(*ROW_KEY, "doc_id", sketch.alias("sketch"))
        sketches = store(sketches.select(*ROW_KEY, "doc_id", "sketch.*"))
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        canonical_ids = store(
            valid_sketches.groupBy("content").agg(F.min("row_id").alias("first"))
        )
        valid_sketches = store(
            join_lookup(valid_sketches.drop("doc_id"), canonical_ids, "content").drop(
                "content"
            )
        )
        exact_duplicates = valid_sketches.where("row_id != first").select(
            "row_id", "first"
        )

        members = store(
            _build_candidate_groups(valid_sketches.where("row_id = first"), store)
        )
        member_keys = members.select(*ROW_KEY).distinct()
        texts = store(
            corpus.joined(member_keys, "inner").select(*ROW_KEY, "text").distinct()
        )
        links = _link_candidate_groups(
            members, texts, shingle_words, min_similarity, store
        )
        roots = connected_components(links.union(exact_duplicates)).toDF(
            "doc_id", "root"
        )
        shingle_counts = sketches.select(*ROW_KEY, "doc_id", "n_shingles").distinct()
        doc_annotations = materialize(
            join_lookup(shingle_counts, roots, "doc_id", "left").drop("doc_id")
        )
    return corpus.result(
        corpus.joined(doc_annotations),
        n_shingles="n_shingles",
        component_id=coalesce("root", "doc_id"),
        kept=col("root").isNull(),
    )


def build_shingle_sets(texts: list[bytes], size: int) -> ShingleSets:
    """Build each text's shingle set. A text of 1 to ``size`` words yields a single shingle."""
    words = Words([text.lower() for text in texts])
    starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - size + 1, words.counts > 0)
    )
    row_idx = words.row[starts]
    codes = words.codes() + 1
    ends = words.first[row_idx + 1]
    base = int(codes.max(initial=0)) + 1
    shingle_ids = np.zeros(len(starts), np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    for word_idx in (starts + offset for offset in range(size)):
        if (int(shingle_ids.max(initial=0)) + 1) * base >= 1 << 63:
            shingle_ids = numbered(shingle_ids)
        shingle_ids = shingle_ids * base + codes.take(word_idx, mode="clip") * (
            word_idx < ends
        )
        hashes = hashes * HASH_MULTIPLIER + words.hashes.take(word_idx, mode="clip") * (
            word_idx < ends
        )
    shingle_ids = numbered(shingle_ids)
    _, distinct_idx = np.unique(row_idx << 32 | shingle_ids, return_index=True)
    counts = np.bincount(row_idx[distinct_idx], minlength=len(texts))
    return ShingleSets(shingle_ids[distinct_idx], mix64(hashes[distinct_idx]), counts)


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, chunk: pa.RecordBatch
) -> dict:
    texts = to_utf8_bytes(chunk["text"])
    sets = build_shingle_sets(texts, shingle_words)
    row_idx = np.repeat(np.arange(len(chunk)), sets.counts)
    band_keys = compute_band_keys(
        compute_signatures(row_idx, sets.hashes, len(chunk), bands * band_rows), bands
    )
    return {
        "n_shingles": sets.counts,
        "content": [sha256(b" ".join(text.lower().split())).digest() for text in texts],
        "bands": list_array(
            np.full(len(chunk), bands), band_keys.ravel().view(np.int64)
        ),
    }


def _build_candidate_groups(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Group the members of non-singleton LSH buckets by ``leader``, the bucket's smallest id."""
    banded = sketches.select(*ROW_KEY, "n_shingles", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("row_id").alias("leader"), count("*").alias("n")
    )
    buckets = store(buckets.where("n > 1").drop("n"))
    return join_lookup(banded, buckets, "band").drop("band").distinct()


def _link_candidate_groups(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    least: Fraction,
    store: Materializer,
) -> DataFrame:
    """Return links with the same connected components as all similar pairs within each group."""

    def compare_tiles(tile_members: DataFrame) -> DataFrame:
        tile_key = ["leader", "left", "right"]
        tile_members = join_lookup(tile_members, texts, ROW_KEY).select(
            *tile_key, "row_id", "text"
        )
        schema = arrow_schema("one long, other long")

        def link_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, tile_texts in _iter_tiles(batches):
                src, dst = _spanning_links(
                    build_shingle_sets(tile_texts, shingle_words), least
                )
                yield pa.record_batch([ids[src], ids[dst]], schema)

        tiles = tile_members.repartition(*tile_key).sortWithinPartitions(*tile_key)
        return store(tiles.mapInArrow(link_partition, "one long, other long"))

    # Compare within blocks. Replicating the leader to every block connects its near-duplicates.
    members = store(_assign_blocks(members, ["leader"], store))
    is_leader = col("row_id") == col("leader")
    block_ids = when(is_leader, sequence(lit(0), col("blocks") - 1)).otherwise(
        array("block")
    )
    links = compare_tiles(
        members.withColumn("left", explode(block_ids)).withColumn("right", col("left"))
    )
    large_groups = members.where("blocks > 1").drop("block", "blocks")
    if large_groups.isEmpty():
        return links

    # Compare across blocks. Pairs within a group's core need no further comparison.
    roots = connected_components(links)
    large_groups = join_lookup(
        large_groups, roots.toDF("row_id", "root"), "row_id", "left"
    )
    large_groups = large_groups.withColumns(
        {"root": coalesce("root", "row_id"), "is_passive": lit(False)}
    )
    large_groups = _mark_core_members(store(large_groups), store)
    large_groups = _within_reach(large_groups, texts, shingle_words, least, store)
    large_groups = store(_assign_blocks(large_groups, ["leader", "in_core"], store))
    block_counts = large_groups.groupBy("leader").agg(
        F.max(when(col("in_core"), col("blocks")).otherwise(0)).alias("core_blocks"),
        F.max(when(~col("in_core"), col("blocks"))).alias("other_blocks"),
    )
    large_groups = join_lookup(large_groups, store(block_counts.dropna()), "leader")
    return roots.union(
        compare_tiles(large_groups.select("leader", *ROW_KEY, inline(_block_pairs())))
    )


def _mark_core_members(members: DataFrame, store: Materializer) -> DataFrame:
    """Set ``in_core`` on each group's largest component or passive members, whichever is larger."""
    components = members.groupBy("leader", "root").agg(
        count("*").alias("size"), count_if("is_passive").alias("passive")
    )
    core_root = when(
        F.max("size") >= F.sum("passive"), F.max(struct("size", "root"))["root"]
    )
    cores = store(components.groupBy("leader").agg(core_root.alias("core")))
    in_core = coalesce(col("root") == col("core"), "is_passive")
    return store(
        join_lookup(members, cores, "leader")
        .withColumn("in_core", in_core)
        .drop("core")
    )


def _within_reach(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    least: Fraction,
    store: Materializer,
) -> DataFrame:
    """Split oversized candidate groups by prefix filtering, without losing any links.

    With shingles sorted rarest first, any two linked texts have a first common shingle (Xiao et
    al., 2008). The shingles ``before`` it are in the union but not the intersection, so each text
    has an upper bound, ``room``, on the other text's ``before`` count. A text is *passive* if
    ``room < before``, and two passive texts cannot be linked. Groups with at most one block outside
    the core are left unchanged.
    """
    non_core_blocks = (
        members.where("NOT in_core")
        .groupBy("leader")
        .agg(_required_block_count().alias("blocks"))
    )
    oversized_groups = store(non_core_blocks.where("blocks > 1").select("leader"))
    if oversized_groups.isEmpty():
        return members
    candidates = (
        join_lookup(members, oversized_groups, "leader", "left_semi")
        .select(*_MEMBER_COLUMNS)
        .distinct()
    )
    candidates = store(join_lookup(store(candidates), texts, ROW_KEY))
    prefixes = store(_rarest_shingles(candidates, shingle_words, least, store))
    min_positions = store(
        prefixes.groupBy("shingle").agg(F.min("before").alias("fewest"))
    )
    prefixes = store(
        join_lookup(prefixes, min_positions, "shingle").where("room >= fewest")
    )
    leaders = prefixes.groupBy("shingle").agg(
        F.min("row_id").alias("leader"), _spans_components()
    )
    leaders = store(leaders.where("spans_components").select("shingle", "leader"))
    is_passive = bool_and(col("room") < col("before")).alias("is_passive")
    subgroups = (
        join_lookup(prefixes, leaders, "shingle")
        .groupBy("leader", *_MEMBER_COLUMNS)
        .agg(is_passive)
    )
    unchanged_groups = join_lookup(
        members.drop("in_core"), oversized_groups, "leader", "left_anti"
    )
    return _mark_core_members(
        store(unchanged_groups.unionByName(subgroups).distinct()), store
    )


def _rarest_shingles(
    texts: DataFrame, shingle_words: int, least: Fraction, store: Materializer
) -> DataFrame:
    """Return each text's prefix: shingles that could be its first match in another component."""

    def hash_shingles(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(to_utf8_bytes(chunk["text"]), shingle_words)
        return {"shingles": list_array(sets.counts, sets.hashes.view(np.int64))}

    shingle_hashes = chunked_udf(hash_shingles, "shingles array<long>", "text")[
        "shingles"
    ]
    sets = store(texts.select(*_MEMBER_COLUMNS, shingle_hashes.alias("shingles")))
    shingles = sets.select(*_MEMBER_COLUMNS, explode("shingles").alias("shingle"))
    doc_freqs = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), _spans_components()
    )
    shared = store(doc_freqs.where("spans_components").select("shingle", "holders"))
    by_rarity = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    sorted_sets = (
        join_lookup(shingles, shared, "shingle")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(by_rarity.alias("all"))
    )

    # Shingles that occur in only one component are ordered before all shared shingles.
    size = col("n_shingles")
    unshared_count = (size - F.size("all")).alias("own")
    exploded = sorted_sets.select(
        *_MEMBER_COLUMNS, unshared_count, posexplode("all").alias("place", "shingle")
    )
    position = col("own") + col("place")
    max_union = call_function(
        "div", (size - position) * least.denominator, lit(least.numerator)
    )
    prefixes = exploded.select(
        *_MEMBER_COLUMNS,
        "shingle",
        position.alias("before"),
        (max_union - size).alias("room"),
    )
    return prefixes.where("room >= 0")


def _spans_components() -> Column:
    return (F.min("root") < F.max("root")).alias("spans_components")


def _required_block_count() -> Column:
    block_fraction = greatest(
        col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_MEMBERS)
    )
    return ceil(F.sum(block_fraction)).cast("int")


def _assign_blocks(
    members: DataFrame, group_cols: list[str], store: Materializer
) -> DataFrame:
    """Add the number of ``blocks`` that each group needs, and hash each member to a ``block``."""
    block_counts = members.groupBy(*group_cols).agg(
        _required_block_count().alias("blocks")
    )
    members = join_lookup(members, store(block_counts), group_cols)
    return members.withColumn("block", pmod(F.hash(*ROW_KEY), "blocks"))


def _block_pairs() -> Column:
    """Return the block pairs (tiles) a member is compared in. Core blocks have negative ids."""
    block_id = when(col("in_core"), -1 - col("block")).otherwise(col("block"))
    min_block_id = when(col("in_core"), 0).otherwise(-col("core_blocks"))
    return transform(
        sequence(min_block_id, col("other_blocks") - 1),
        lambda other_id: struct(
            F.least(block_id, other_id).alias("left"),
            greatest(block_id, other_id).alias("right"),
        ),
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield the ids and texts of each tile in a sorted partition."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_MEMBERS):
                *keys, texts = batch.slice(start, BLOCK_MEMBERS).columns
                yield from zip(*(key.to_pylist() for key in keys), to_utf8_bytes(texts))

    for _, tile in groupby(iter_rows(), lambda row: row[:3]):
        *_, ids, texts = zip(*tile)
        yield np.array(ids, np.int64), list(texts)


def _spanning_links(
    sets: ShingleSets, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on similar sets and return the non-root set indices with their roots."""
    counts = sets.counts
    intersections = _count_intersections(sets.numbers, sets.counts)
    unions = counts[:, None] + counts - intersections
    is_similar = np.triu(
        intersections * least.denominator >= unions * least.numerator, 1
    )
    parent = np.arange(len(counts))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parent[parent[nodes]] != parent[nodes]).any():
            parent[nodes] = parent[parent[nodes]]
        return parent[nodes]

    for node in np.flatnonzero(is_similar.any(axis=1)):
        roots = find_roots(np.append(np.flatnonzero(is_similar[node]), node))
        parent[roots] = roots.min()
    roots = find_roots(np.arange(len(counts)))
    non_roots = np.flatnonzero(roots != np.arange(len(counts)))
    return non_roots, roots[non_roots]


def _count_intersections(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using binary matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    row_idx = np.repeat(np.arange(len(counts)), counts)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersections = np.zeros((len(counts), len(counts)), np.int64)
    width = math.ceil(_MATRIX_CELLS / len(counts))
    for start in range(0, len(doc_freqs), width):
        entries = slice(*np.searchsorted(col_idx, [start, start + width]))
        matrix = np.zeros((len(counts), min(width, len(doc_freqs) - start)), np.float32)
        matrix[row_idx[entries], col_idx[entries] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
