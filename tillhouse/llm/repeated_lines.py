"""Line deduplication using a deletion-neighbourhood join.

Two lines are one word edit apart if and only if deleting a word from one gives the other, or
deleting the word at the same position from both makes them equal. Each distinct line therefore
emits hashes of itself and all its one-word deletions as join keys. Each line is paired with its
earliest candidate match, and the edit distance to that match is verified on the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    map_from_entries,
    struct,
    try_element_at,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    Corpus,
    flatten,
    list_array,
    map_chunks,
    chunked_udf,
    take_rows,
    to_utf8_bytes,
)
from tillhouse.llm.exchange import (
    KeyedRecords,
    bucket_count,
    find_shared,
    shuffle_and_apply,
    shared_keys,
)
from tillhouse.llm.words import HASH_MULTIPLIER, Words, mix64, concat_ranges, run_starts
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Materializer, materialize, scratch_tables

_LINE_KEY = ["row_id", "line", "row_hash"]
_LINE_POSITION_SCHEMA = "row_id long, row_hash long, line int"
_NEAR_DUPLICATE_SCHEMA = f"{_LINE_POSITION_SCHEMA}, witness string"
_MODULAR_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
# A variant is tagged with the position of the deleted word, or with one of these sentinels: the
# whole line, or a deletion at any position.
_WHOLE, _SHORTENED = -1, -2


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each line that is within ``max_edits`` of an earlier line of the input.

    An edit inserts, deletes or replaces one word, and ``max_edits`` must be 0 or 1. A line with
    fewer than ``min_words`` words matches only lines with the same words. Lines are split on line
    feeds and words on ASCII whitespace. Lines are ordered by document id and then line number, so
    duplicates within a document are removed too.

    Adds ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based) and ``kept_text``. Blank lines
    are always kept. A null text has no lines and stays null. Lines that tie on id and line number
    are both kept, and rows with a null id are excluded from matching. Texts and lines are never
    truncated.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    corpus = Corpus(docs, id_col, text_col)
    texts_df = corpus.rows.select(*ROW_KEY, "doc_id", "text")
    n_buckets = bucket_count(texts_df)
    with scratch_tables(corpus.spark) as store:
        exact_df = shuffle_and_apply(
            texts_df,
            n_buckets,
            _line_digests,
            _find_duplicate_lines,
            _LINE_POSITION_SCHEMA,
        )
        duplicates_df = store(
            exact_df.groupBy(*ROW_KEY).agg(collect_set("line").alias("copies"))
        )
        candidates_df = _find_near_duplicate_lines(
            texts_df, n_buckets, duplicates_df, min_words if max_edits else None, store
        )
        near_matches = collect_list(struct("line", "witness")).alias("near")
        duplicates_df = materialize(
            duplicates_df.join(
                candidates_df.groupBy(*ROW_KEY).agg(near_matches), ROW_KEY, "full"
            )
        )
    schema = "n_lines long, n_removed long, removed_lines array<int>, kept_text string"
    return corpus.annotated(
        corpus.joined(duplicates_df),
        chunked_udf(_remove_lines, schema, "text", "copies", "near"),
    )


def within_one_edit(left: Sequence, right: Sequence) -> bool:
    """Return whether the edit distance between two sequences is at most one."""
    short, long = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]


class _Lines:
    """A chunk's lines (``texts``), each with its source ``row`` and its line ``number``."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        lines_per_row = [text.split(b"\n") for text in to_utf8_bytes(chunk["text"])]
        counts = np.array([len(lines) for lines in lines_per_row], np.int64)
        self.texts = [line for lines in lines_per_row for line in lines]
        self.first = np.cumsum(counts) - counts
        self.row = np.repeat(np.arange(len(lines_per_row)), counts)
        self.number = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)


def _line_digests(chunk: pa.RecordBatch) -> KeyedRecords:
    """Compute a 128-bit digest of each non-blank line after normalising whitespace."""
    lines = _Lines(chunk)
    normalised = [b" ".join(line.split()) for line in lines.texts]
    non_blank = np.flatnonzero([len(line) for line in normalised])
    digests = b"".join(xxhash.xxh3_128_digest(line) for line in normalised if line)
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy()
    records = take_rows(chunk, ["doc_id", "row_hash"], lines.row[non_blank])
    return KeyedRecords(
        high, {**records, "line": lines.number[non_blank], "high": high, "low": low}
    )


def _find_duplicate_lines(bucket: pa.Table) -> dict:
    line, ids, low, high = (
        bucket[name].to_numpy() for name in ("line", "doc_id", "low", "high")
    )
    order = np.lexsort((line, ids, low, high))
    group_starts = run_starts(high[order], low[order])
    first_idx = order[np.repeat(group_starts, np.diff(group_starts, append=len(order)))]
    dup_idx = order[(ids[order] != ids[first_idx]) | (line[order] != line[first_idx])]
    return {
        "row_id": ids[dup_idx],
        "row_hash": bucket["row_hash"].take(dup_idx),
        "line": line[dup_idx],
    }


def _deletion_variants(chunk: pa.RecordBatch, min_words: int) -> tuple:
    """Hash each line and its one-word deletions, skipping exact duplicates and short lines.

    Returns the chunk's lines and each variant's line index, deleted position and hash.
    """
    lines = _Lines(chunk)
    words = Words(lines.texts)
    counts = np.where(words.counts >= max(min_words, 1), words.counts, 0)
    dup_row, dup_line = flatten(chunk["copies"])
    counts[lines.first[dup_row] + dup_line] = 0

    # The polynomial hash of any span is the difference of two prefix sums.
    powers = np.cumprod(np.full(len(words), HASH_MULTIPLIER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)])
    inv_powers = np.cumprod(np.full(len(words) + 1, _MODULAR_INVERSE))
    line_idx = np.repeat(np.arange(len(counts)), counts)
    word_idx = concat_ranges(words.first[:-1], counts)
    start = words.first[line_idx]
    end = words.first[line_idx + 1]
    deletion_hashes = (
        sums[word_idx]
        - sums[start]
        + (sums[end] - sums[word_idx + 1]) * _MODULAR_INVERSE
    ) * inv_powers[start]
    eligible = np.flatnonzero(counts)
    line_starts = words.first[eligible]
    line_ends = words.first[eligible + 1]
    line_hashes = (sums[line_ends] - sums[line_starts]) * inv_powers[line_starts]

    offsets = (np.cumsum(counts) - counts)[eligible]
    columns = (
        (line_idx, eligible),
        (word_idx - start, _WHOLE),
        (deletion_hashes, line_hashes),
    )
    line_idx, position, hashes = (
        np.insert(deletions, offsets, whole) for deletions, whole in columns
    )
    return lines, line_idx, position, mix64(hashes)


def _find_near_duplicate_lines(
    texts_df: DataFrame,
    n_buckets: int,
    duplicates_df: DataFrame,
    min_words: int | None,
    store: Materializer,
) -> DataFrame:
    """Find lines that share a variant with an earlier line, returning its text as ``witness``."""
    if min_words is None:
        return texts_df.sparkSession.createDataFrame([], _NEAR_DUPLICATE_SCHEMA)

    def emit_variant_keys(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines, line_idx, _, hashes = _deletion_variants(chunk, min_words)
        distinct = run_starts(hashes, line_idx)
        return (
            lines.row[line_idx[distinct]],
            hashes[distinct],
            np.ones(len(distinct), bool),
        )

    def extract_candidates(chunk: pa.RecordBatch) -> dict:
        """Return lines with a shared variant, with build (``offers``) and probe (``asks``) keys."""
        lines, line_idx, position, hashes = _deletion_variants(chunk, min_words)
        shared = np.union1d(*find_shared(chunk, lines.row[line_idx], hashes))
        line_idx, position, hashes = line_idx[shared], position[shared], hashes[shared]
        group_starts = run_starts(line_idx)
        is_whole = position == _WHOLE
        counts = np.diff(group_starts, append=len(line_idx))
        candidate_idx = line_idx[group_starts]

        def make_join_keys(
            whole_line_tags: list[int], deletion_tag: int
        ) -> pa.ListArray:
            tags = np.stack([position, np.full(len(line_idx), deletion_tag)], axis=1)
            tags[is_whole] = whole_line_tags
            join_keys = mix64(hashes[:, None] + tags.view(np.uint64) * HASH_MULTIPLIER)
            return list_array(2 * counts, join_keys.ravel().view(np.int64))

        return {
            **take_rows(chunk, ROW_KEY, lines.row[candidate_idx]),
            "line": lines.number[candidate_idx],
            "witness": [lines.texts[i] for i in candidate_idx.tolist()],
            "offers": make_join_keys([_WHOLE, _WHOLE], _SHORTENED),
            "asks": make_join_keys([_SHORTENED, _SHORTENED], _WHOLE),
        }

    # Use the id as the only join key, so that both passes reuse one shuffle of the texts.
    texts_df = texts_df.where("doc_id IS NOT NULL")
    duplicates_by_hash = map_from_entries(
        collect_list(struct("row_hash", "copies"))
    ).alias("copies")
    texts_df = texts_df.join(
        duplicates_df.groupBy("row_id").agg(duplicates_by_hash).hint("merge"),
        "row_id",
        "left",
    )
    texts_df = texts_df.withColumn("copies", try_element_at("copies", col("row_hash")))
    keyed_df = texts_df.join(
        shared_keys(texts_df, n_buckets, emit_variant_keys).hint("merge"),
        "row_id",
        "left",
    )
    candidates_df = store(
        map_chunks(
            keyed_df,
            extract_candidates,
            f"{_NEAR_DUPLICATE_SCHEMA}, offers array<long>, asks array<long>",
        )
    )

    line_key = struct(*_LINE_KEY)
    build_df = candidates_df.select(
        explode("offers").alias("key"), line_key.alias("partner")
    )
    earliest_df = store(build_df.groupBy("key").agg(F.min("partner").alias("partner")))
    probe_df = candidates_df.select(
        *_LINE_KEY, explode(array_distinct("asks")).alias("key")
    )
    is_earlier = struct("partner.row_id", "partner.line") < struct("row_id", "line")
    pairs_df = join_lookup(probe_df, earliest_df, "key").where(is_earlier)
    pairs_df = store(
        pairs_df.groupBy(*_LINE_KEY).agg(F.min("partner").alias("partner"))
    )
    line_texts_df = candidates_df.select(
        line_key.alias("partner"), "witness"
    ).distinct()
    return join_lookup(pairs_df, line_texts_df, "partner").drop("partner")


def _remove_lines(chunk: pa.RecordBatch) -> dict:
    result: dict[str, list] = {
        "n_lines": [],
        "n_removed": [],
        "removed_lines": [],
        "kept_text": [],
    }
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for text, duplicates, candidates in zip(
        texts, chunk["copies"].to_pylist(), chunk["near"].to_pylist()
    ):
        lines = text.split(b"\n") if text else []
        removed = set(duplicates or ())
        for pair in candidates or ():
            if within_one_edit(
                lines[pair["line"]].split(), pair["witness"].encode().split()
            ):
                removed.add(pair["line"])
        kept_lines = (
            line for number, line in enumerate(lines) if number not in removed
        )
        result["n_lines"].append(len(lines))
        result["n_removed"].append(len(removed))
        result["removed_lines"].append(sorted(removed))
        result["kept_text"].append(b"\n".join(kept_lines) if removed else text)
    return result
