"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive k-gram hashes is a fingerprint. Two texts that share
``w + k - 1`` consecutive words select the same k-gram, so a join on fingerprints finds every shared
window. Each match is then extended by comparing words as bytes, which rules out hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, octet_length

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
from tillhouse.llm.words import (
    LETTER_OR_DIGIT,
    HashSet,
    Words,
    span_coverage_mask,
    concat_ranges,
    run_starts,
)
from tillhouse.operators.joins import join_header_lines, join_lookup
from tillhouse.sources.storage import materialize, scratch_tables

MAX_BROADCAST_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 100
_PAIRS_PER_BATCH = 1 << 18
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_PUNCTUATION_TO_SPACES = bytes(
    byte if LETTER_OR_DIGIT[byte] else ord(" ") for byte in range(256)
)
_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hits array<struct<start: long, end: long>>, contaminated boolean"
)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find runs of ``window`` words that documents share with a ``benchmark`` item (item_id, text).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. An
    item shorter than ``window`` must match in full. Adds ``n_words``, ``n_hit`` (matched word
    count), ``item_ids`` (distinct, sorted as strings), ``hits`` (half-open spans of word
    positions) and ``contaminated``. Null and empty texts have no words, in either input. An item
    with a null id still matches but is omitted from ``item_ids``. Each row is evaluated
    independently, regardless of its id, and texts are never truncated.

    A benchmark of up to ``max_broadcast_bytes`` is broadcast for a map-side join. A larger one
    uses a shuffle join on fingerprints, with the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs, id_col, text_col)
    items_df = benchmark.select(col("item_id").cast("string"), "text").where(
        "text IS NOT NULL"
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        index = corpus.spark.sparkContext.broadcast(
            _ItemIndex(items_df.collect(), window)
        )
        result_col = chunked_udf(
            lambda chunk: index.value.search(chunk["text"]), _RESULT_SCHEMA, "text"
        )
        return corpus.annotated(corpus.rows, result_col)

    def summarize_chunk(chunk: pa.RecordBatch) -> dict:
        words, (row_indices, spans) = _tokenize_words(
            to_utf8_bytes(chunk["text"])
        ), flatten(chunk["spans"])
        starts = words.first[row_indices] + (spans >> 32)
        hit_mask = span_coverage_mask(starts, starts + (spans & 0xFFFFFFFF), len(words))
        return _summarize_hits(
            words, hit_mask, [set(ids or ()) for ids in chunk["items"].to_pylist()]
        )

    joined_df = corpus.joined(_join_by_shuffle(corpus, items_df, window))
    return corpus.annotated(
        joined_df,
        chunked_udf(summarize_chunk, _RESULT_SCHEMA, "text", "spans", "items"),
    )


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, with at least one in every ``window`` words."""
    positions, hashes = _min_hash_ngrams(words, window)
    unique_indices = run_starts(positions)
    return positions[unique_indices], hashes[unique_indices]


def _min_hash_ngrams(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint position and hash for each of ``words.window_starts(window)``."""
    ngram_size = _ngram_size(window)
    hashes = words.window_hashes(ngram_size)
    # Pack the position into the low bits, so the minimum includes it and ties go to the leftmost.
    sort_keys = hashes & ~_LOW_32_MASK | np.arange(len(words), dtype=np.uint64)
    min_keys = sort_keys.copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(min_keys[:-offset], sort_keys[offset:], out=min_keys[:-offset])
    positions = (min_keys[words.window_starts(window)] & _LOW_32_MASK).view(np.int64)
    return positions, hashes[positions]


def _ngram_size(window: int) -> int:
    return (window + 1) // 2


def _tokenize_words(texts: Sequence[bytes]) -> Words:
    return Words([text.lower() for text in texts], LETTER_OR_DIGIT)


def _item_fingerprints(
    items: Words, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each effective window size with its items' fingerprint positions and hashes."""
    sizes = np.minimum(items.counts, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        positions, hashes = winnow(items, size)
        size_mask = sizes[items.row[positions]] == size
        yield size, positions[size_mask], hashes[size_mask]


class _ItemIndex:
    """An inverted index of benchmark items by fingerprint, for each window size."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.words = _tokenize_words([text.encode() for _, text in items])
        all_positions = np.arange(len(self.words))
        tokens = self.words.spans(all_positions, all_positions + 1)
        self.vocabulary = {word: code for code, word in enumerate(tokens)}
        self.codes = np.array([self.vocabulary[word] for word in tokens])
        self.tables = {}
        for size, positions, hashes in _item_fingerprints(self.words, window):
            order = np.argsort(hashes)
            offsets = run_starts(hashes[order])
            counts = np.diff(offsets, append=len(order))
            self.tables[size] = (
                HashSet(hashes[order][offsets]),
                offsets,
                counts,
                positions[order],
            )

    def search(self, texts: pa.Array) -> dict:
        """Search documents for benchmark matches and return the result columns."""
        words = _tokenize_words(to_utf8_bytes(texts))
        hit_mask = np.zeros(len(words), bool)
        matched_ids: list[set] = [set() for _ in range(len(texts))]
        for size in self.tables:
            for doc_positions, item_positions in self._join(words, size):
                starts, ends = self._extend(words, doc_positions, item_positions, size)
                is_match = ends - starts >= size
                hit_mask |= span_coverage_mask(
                    starts[is_match], ends[is_match], len(words)
                )
                pairs = np.unique(
                    words.row[doc_positions[is_match]] << 32
                    | self.words.row[item_positions[is_match]]
                )
                for pair in pairs.tolist():
                    matched_ids[pair >> 32].add(self.ids[pair & 0xFFFFFFFF])
        return _summarize_hits(words, hit_mask, matched_ids)

    def _join(self, words: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions of matching fingerprints in bounded batches."""
        item_hashes, offsets, counts, item_positions = self.tables[size]
        positions, hashes = winnow(words, size)
        match_indices, hash_indices = item_hashes.find(hashes)
        batch_starts = run_starts(
            np.cumsum(counts[hash_indices]) // _PAIRS_PER_BATCH
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(hash_indices)]):
            batch = hash_indices[start:end]
            doc_positions = np.repeat(
                positions[match_indices[start:end]], counts[batch]
            )
            yield doc_positions, item_positions[
                concat_ranges(offsets[batch], counts[batch])
            ]

    def _extend(
        self,
        words: Words,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
        size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of matching words around each hit, within the windows that contain it."""
        lookback = size - _ngram_size(size)
        context = span_coverage_mask(
            (doc_positions - lookback).clip(0),
            (doc_positions + size).clip(max=len(words)),
            len(words),
        )
        context = np.flatnonzero(context)
        doc_codes = np.full(len(words), -1)
        doc_codes[context] = [
            self.vocabulary.get(word, -1) for word in words.spans(context, context + 1)
        ]

        def count_matching_words(offsets: range) -> np.ndarray:
            is_match = np.ones(len(doc_positions), bool)
            length = np.zeros(len(doc_positions), np.int64)
            for offset in offsets:
                for tokens, positions in (
                    (words, doc_positions),
                    (self.words, item_positions),
                ):
                    row = tokens.row[positions]
                    is_match &= (tokens.first[row] <= positions + offset) & (
                        positions + offset < tokens.first[row + 1]
                    )
                item_codes = self.codes.take(item_positions + offset, mode="clip")
                is_match &= (
                    doc_codes.take(doc_positions + offset, mode="clip") == item_codes
                )
                length += is_match
            return length

        return doc_positions - count_matching_words(
            range(-1, -lookback - 1, -1)
        ), doc_positions + count_matching_words(range(size))


def _summarize_hits(words: Words, hit_mask: np.ndarray, item_ids: list[set]) -> dict:
    """Build the result columns from the matched-word mask and each document's matched item ids."""
    starts, ends = words.runs(hit_mask)
    row_indices = words.row[starts]
    spans = [starts - words.first[row_indices], ends - words.first[row_indices]]
    n_hit = np.bincount(words.row[hit_mask], minlength=len(item_ids))
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "hits": list_array(
            np.bincount(row_indices, minlength=len(item_ids)),
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        ),
        "contaminated": n_hit > 0,
    }


def _join_by_shuffle(corpus: Corpus, items: DataFrame, window: int) -> DataFrame:
    """Return the matching window ``spans`` and benchmark ``items`` for each contaminated document.

    A semi join finds the document fingerprints that occur in any item. Each is expanded to the
    windows that selected it, which are then joined on their text. Documents and items are thus
    paired only when they share a full window, so common phrases cannot cause a join explosion.
    """

    def extract_item_windows(chunk: pa.RecordBatch) -> dict:
        words = _tokenize_words(to_utf8_bytes(chunk["text"]))
        item_window_sizes = np.minimum(words.counts, window)
        starts, lengths, fingerprints = _all_windows(
            words, {window, *item_window_sizes.tolist()} - {0}
        )
        size_mask = lengths == item_window_sizes[words.row[starts]]
        return {
            "item_id": chunk["item_id"].take(words.row[starts[size_mask]]),
            "size": lengths[size_mask],
            "fingerprint": fingerprints[size_mask],
            "words": _window_texts(words, starts[size_mask], lengths[size_mask]),
        }

    def extract_fingerprints(chunk: pa.RecordBatch) -> dict:
        words = _tokenize_words(to_utf8_bytes(chunk["text"]))
        positions, hashes = map(
            np.concatenate, zip(*(winnow(words, size) for size in sizes))
        )
        return {
            **take_rows(chunk, ROW_KEY, words.row[positions]),
            "fingerprint": hashes.view(np.int64),
        }

    def expand_to_windows(chunk: pa.RecordBatch) -> dict:
        words = _tokenize_words(to_utf8_bytes(chunk["text"]))
        starts, lengths, fingerprints = _all_windows(words, sizes)
        is_hit = np.isin(fingerprints, flatten(chunk["known"])[1])
        starts, lengths, row_indices = (
            starts[is_hit],
            lengths[is_hit],
            words.row[starts[is_hit]],
        )
        return {
            **take_rows(chunk, ROW_KEY, row_indices),
            "span": (starts - words.first[row_indices]) << 32 | lengths,
            "words": _window_texts(words, starts, lengths),
        }

    row_key_ddl = "row_id long, row_hash long"
    item_ddl = "item_id string, size long, fingerprint long"
    with scratch_tables(corpus.spark) as store:
        item_windows_df = store(
            map_chunks(
                items, extract_item_windows, f"{item_ddl}, words binary"
            ).distinct()
        )
        sizes = [
            row.size for row in item_windows_df.select("size").distinct().collect()
        ] or [window]
        texts_df = corpus.rows.select(*ROW_KEY, "text")
        fingerprints_df = store(
            map_chunks(
                texts_df, extract_fingerprints, f"{row_key_ddl}, fingerprint long"
            )
        )
        hits_by_doc = _semi_join(
            fingerprints_df, item_windows_df, "fingerprint"
        ).groupBy(*ROW_KEY)
        hits_by_doc = store(hits_by_doc.agg(collect_set("fingerprint").alias("known")))
        candidates_df = corpus.joined(hits_by_doc, "inner").select(
            *ROW_KEY, "text", "known"
        )
        doc_windows_df = store(
            map_chunks(
                candidates_df,
                expand_to_windows,
                f"{row_key_ddl}, span long, words binary",
            )
        )
        matches_df = store(_semi_join(doc_windows_df, item_windows_df, "words"))

        spans_df = matches_df.groupBy(*ROW_KEY).agg(collect_set("span").alias("spans"))
        distinct_matches_df = matches_df.drop("span").distinct()
        pairs_df = join_header_lines(
            item_windows_df.select("words", "item_id"), distinct_matches_df, "words"
        )
        item_ids_df = pairs_df.groupBy(*ROW_KEY).agg(
            collect_set("item_id").alias("items")
        )
        return materialize(spans_df.join(item_ids_df.hint("merge"), ROW_KEY))


def _semi_join(rows: DataFrame, others: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(rows, others.select(join_key).distinct(), join_key, "left_semi")


def _all_windows(words: Words, sizes: Iterable[int]) -> tuple[np.ndarray, ...]:
    """Return the start, length and fingerprint of every window of each size."""
    windows = []
    for size in sizes:
        starts, (_, hashes) = words.window_starts(size), _min_hash_ngrams(words, size)
        windows.append((starts, np.full(len(starts), size), hashes.view(np.int64)))
    return tuple(map(np.concatenate, zip(*windows)))


def _window_texts(words: Words, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Return the words of each window, joined by spaces."""
    spans = words.spans(starts, starts + lengths)
    return [b" ".join(span.translate(_PUNCTUATION_TO_SPACES).split()) for span in spans]
