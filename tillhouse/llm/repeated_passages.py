"""Substring deduplication with fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so that any window contains a
full block. These blocks form the index, which is probed with a sliding window over every document.
Each hit is then shuffled to its block's bucket with its surrounding words, and extended there by
comparing text. A document's extended hits are merged into its maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tillhouse.llm.corpus import (
    ROW_KEY,
    Corpus,
    flatten,
    list_array,
    chunked_udf,
    to_utf8_bytes,
)
from tillhouse.llm.exchange import (
    KeyedRecords,
    bucket_count,
    find_shared,
    shuffle_and_apply,
    shared_keys,
)
from tillhouse.llm.words import Words, span_coverage_mask, run_starts
from tillhouse.sources.storage import materialize, scratch_tables

_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"


def remove_repeats(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Adds ``n_words``, ``n_removed``, ``repeats`` (maximal half-open spans of word positions) and
    ``kept_text`` (the remaining words, joined by spaces). Null and empty texts have no words. Rows
    with equal ids are not deduplicated against each other, and rows with a null id are excluded
    from matching. Each text is processed whole, however long, so a single task holds a record for
    each of its words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs, id_col, text_col)
    block_size = (window + 1) // 2
    texts_df = corpus.rows.select(*ROW_KEY, "doc_id", "text").where(
        "doc_id IS NOT NULL"
    )
    n_buckets = bucket_count(texts_df)

    def emit_block_keys(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(to_utf8_bytes(chunk["text"]))
        offsets = words.window_starts(block_size)
        row = words.row[offsets]
        return (
            row,
            words.window_hashes(block_size)[offsets],
            (offsets - words.first[row]) % block_size == 0,
        )

    with scratch_tables(corpus.spark) as store:
        hits_df = store(shared_keys(texts_df, n_buckets, emit_block_keys))
        spans_df = shuffle_and_apply(
            texts_df.join(hits_df.hint("merge"), "row_id"),
            n_buckets,
            lambda chunk: _extract_hit_contexts(chunk, block_size, window),
            lambda bucket: _extend_hits(bucket, window),
            "row_id long, row_hash long, span long",
        )
        spans_df = materialize(
            spans_df.groupBy(*ROW_KEY).agg(collect_set("span").alias("spans"))
        )
    return corpus.annotated(
        corpus.joined(spans_df),
        chunked_udf(_remove_passages, _RESULT_SCHEMA, "text", "spans"),
    )


def _extract_hit_contexts(
    chunk: pa.RecordBatch, block_size: int, window: int
) -> KeyedRecords:
    """Return each hit with the words of all windows containing its block, keyed by block hash.

    A block shared by many documents is a hot key, and each document may continue it differently.
    Its hits are instead emitted as individual windows, each keyed by the hash of the full window.
    """
    words = Words(to_utf8_bytes(chunk["text"]))
    offsets = words.window_starts(block_size)
    block_hashes = words.window_hashes(block_size)
    hits, hot_hits = (
        offsets[idx]
        for idx in find_shared(chunk, words.row[offsets], block_hashes[offsets])
    )

    def get_context_bounds(
        hits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.maximum(hits - (window - block_size), words.first[words.row[hits]])
        ends = np.minimum(hits + window, words.first[words.row[hits] + 1])
        has_full_window = ends - starts >= window
        return hits[has_full_window], starts[has_full_window], ends[has_full_window]

    hits, starts, ends = get_context_bounds(hits)
    _, hot_starts, hot_ends = get_context_bounds(hot_hits)
    hot_windows = np.flatnonzero(
        span_coverage_mask(hot_starts, hot_ends - window + 1, len(words))
    )
    keys = np.concatenate(
        [block_hashes[hits], words.window_hashes(window)[hot_windows]]
    )
    starts, ends = np.concatenate([starts, hot_windows]), np.concatenate(
        [ends, hot_windows + window]
    )

    order = np.argsort(starts, kind="stable")
    starts, ends, row = starts[order], ends[order], words.row[starts[order]]
    records = {
        "doc_id": chunk["doc_id"].take(row),
        "row_hash": chunk["row_hash"].take(row),
        "start": (starts - words.first[row]).astype(np.int32),
        "text": pa.array(
            [b" ".join(t.split()) for t in words.spans(starts, ends)], pa.binary()
        ),
    }
    return KeyedRecords(keys[order], records)


def _extend_hits(bucket: pa.Table, window: int) -> dict:
    """Return spans of at least ``window`` words that also occur in an earlier document's hit."""
    words = Words(bucket["text"].to_pylist())
    offsets = words.window_starts(window)
    hit_idx = words.row[offsets]
    ids = bucket["doc_id"].to_numpy()

    # Group windows by hash first, then compare text only where a hash occurs more than once.
    _, group, sizes = np.unique(
        words.window_hashes(window)[offsets], return_inverse=True, return_counts=True
    )
    offsets = offsets[sizes[group] > 1]
    hit_idx = hit_idx[sizes[group] > 1]
    encoded = pa.array(
        words.spans(offsets, offsets + window), pa.large_binary()
    ).dictionary_encode()
    group = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group, ids[hit_idx])
    offsets = offsets[min_doc_ids[group] < ids[hit_idx]]

    first_idx = run_starts(offsets - np.arange(len(offsets)), words.row[offsets])
    hit_idx = words.row[offsets[first_idx]]
    starts = (
        bucket["start"].to_numpy()[hit_idx] + offsets[first_idx] - words.first[hit_idx]
    )
    lengths = np.diff(first_idx, append=len(offsets)) + window - 1
    spans = starts << 32 | lengths
    return {
        "row_id": ids[hit_idx],
        "row_hash": bucket["row_hash"].take(hit_idx),
        "span": spans,
    }


def _remove_passages(chunk: pa.RecordBatch) -> dict:
    words = Words(to_utf8_bytes(chunk["text"]))
    row, spans = flatten(chunk["spans"])
    starts = words.first[row] + (spans >> 32)
    is_duplicate = span_coverage_mask(starts, starts + (spans & 0xFFFFFFFF), len(words))

    kept_words: list[list[bytes]] = [[] for _ in range(len(chunk))]
    starts, ends = words.runs(~is_duplicate)
    for row, passage in zip(words.row[starts].tolist(), words.spans(starts, ends)):
        kept_words[row] += passage.split()
    starts, ends = words.runs(is_duplicate)
    row = words.row[starts]
    repeats = [starts - words.first[row], ends - words.first[row]]
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(words.row[is_duplicate], minlength=len(chunk)),
        "repeats": list_array(
            np.bincount(row, minlength=len(chunk)),
            pa.StructArray.from_arrays(repeats, ["start", "end"]),
        ),
        "kept_text": [b" ".join(row_words) for row_words in kept_words],
    }
