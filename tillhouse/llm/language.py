"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, with word boundaries
represented as spaces. Each text is assigned the language with the smallest out-of-place distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    row_number,
    struct,
)

from tillhouse.functions.names import column_named
from tillhouse.llm.corpus import Corpus, arrow_schema, chunks, chunked_udf, ship_package
from tillhouse.llm.words import lookup_sorted, run_starts

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 1000

# An n-gram is packed into an integer as three zero-padded code points; any letter fits in 18 bits.
# The top ten bits hold the index of the text within its chunk.
_LETTER_BITS = 18
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_NGRAM_BITS = 3 * _LETTER_BITS
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, in descending order of frequency."""

    size: int
    ranked: dict[str, list[int]]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        vocab = np.unique(
            np.array([g for ngrams in self.ranked.values() for g in ngrams], np.uint64)
        )
        vocab_indices = [
            np.searchsorted(vocab, np.array(g, np.uint64)) for g in self.ranked.values()
        ]
        return vocab, [(idx, np.arange(len(idx))) for idx in vocab_indices]

    def identify(self, texts: list[str | None]) -> dict:
        """Return the predicted language and similarity score for each text."""
        row_idx, ngrams, ranks = _top_ngrams(texts, self.size)
        max_distance = np.bincount(row_idx, minlength=len(texts)) * self.size
        vocab, profiles = self._tables
        in_vocab, vocab_idx = lookup_sorted(ngrams, vocab)
        row_idx = row_idx[in_vocab]
        ranks = ranks[in_vocab]

        # Distance is max_distance - similarity; n-grams closer to their profile rank score higher.
        best_lang = np.full(len(texts), -1)
        best_similarity = np.full(len(texts), -1.0)
        for lang_idx, (profile_indices, profile_ranks) in enumerate(profiles):
            rank_lookup = np.full(len(vocab), -self.size)
            rank_lookup[profile_indices] = profile_ranks
            ngram_scores = np.maximum(
                self.size - np.abs(rank_lookup[vocab_idx] - ranks), 0
            )
            similarity = np.bincount(row_idx, ngram_scores, len(texts))
            best_lang[(similarity > best_similarity) & (max_distance > 0)] = lang_idx
            best_similarity = np.maximum(similarity, best_similarity)
        return {
            "lang_pred": np.array([*self.ranked, UNKNOWN_LANGUAGE])[best_lang].tolist(),
            "score": best_similarity.clip(0) / max_distance.clip(1),
        }


def learn_profiles(
    docs: DataFrame, size: int = 500, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Count n-grams per language over the full texts and keep the top ``size`` for each.

    Rows with a null language or no letters are ignored. Frequency ties are broken by code point.
    To bound the model size, raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        column_named(lang_col).cast("string"), column_named(text_col)
    )
    labelled = labelled.toDF("lang", "text").dropna()
    ddl = "lang string, gram long, count long"
    schema = arrow_schema(ddl)

    def count_partition_ngrams(batches):
        for batch in batches:
            chunk_counts = []
            for chunk in chunks(batch):
                languages = chunk["lang"].dictionary_encode()
                keys, counts = _count_ngrams(
                    chunk["text"].to_pylist(), languages.indices.to_numpy()
                )
                columns = [
                    languages.dictionary.take(keys >> _NGRAM_BITS),
                    keys & _NGRAM_MASK,
                    counts,
                ]
                chunk_counts.append(
                    pa.record_batch(columns, names=schema.names).cast(schema)
                )
            grouped = pa.Table.from_batches(chunk_counts, schema).group_by(
                ["lang", "gram"], False
            )
            batch_counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            yield from batch_counts.select(schema.names).to_batches()

    totals = (
        labelled.mapInArrow(count_partition_ngrams, ddl)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams = totals.select("lang", "gram", rank.alias("rank")).where(
        col("rank") <= size
    )
    ranked_ngrams = array_sort(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(size, dict(profiles))


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, where the score is ``1 - distance / max_distance``.

    Predictions use the full text and no other column. Null texts and texts without letters get
    ``und`` and 0, as do all texts if ``profiles`` is empty. Ties are broken by language name.
    """
    corpus = Corpus(docs, id_col, text_col)
    prediction = chunked_udf(
        lambda chunk: profiles.identify(chunk["text"].to_pylist()),
        "lang_pred string, score double",
        "text",
    )
    return corpus.annotated(corpus.rows, prediction)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = map(chr, range(1 << _LETTER_BITS))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters], np.uint64
    )


def _count_ngrams(
    texts: list[str | None], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct n-grams, with the group id in the top bits, and their counts."""
    padded = [f" {text or ''} " for text in texts]
    code_points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), np.uint32)
    letters = _case_fold_table().take(code_points, mode="clip")
    keys = np.repeat(
        group_ids.astype(np.uint64) << _NGRAM_BITS, [len(text) for text in padded]
    )
    keys |= letters[:-2] << 2 * _LETTER_BITS
    keys |= letters[1:-1] << _LETTER_BITS
    keys |= letters[2:]
    keys.sort()
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))

    # Every shorter n-gram is a trigram prefix, so its count rolls up from the sorted trigrams.
    ngram_counts = []
    for shift in (0, _LETTER_BITS, 2 * _LETTER_BITS):
        keys = keys >> shift << shift
        starts = run_starts(keys)
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        first_char = keys >> 2 * _LETTER_BITS & _LETTER_MASK
        second_char = keys >> _LETTER_BITS & _LETTER_MASK
        in_word = (
            (first_char != _SPACE) | (second_char > _SPACE)
            if shift
            else second_char != _SPACE
        )
        ngram_counts.append((keys[in_word], counts[in_word]))
    return tuple(map(np.concatenate, zip(*ngram_counts)))


def _top_ngrams(
    texts: list[str | None], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's top ``size`` n-grams as parallel arrays of text index, n-gram and rank."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    row_idx = (keys >> _NGRAM_BITS).view(np.int64)
    order = np.argsort(row_idx << 32 | (1 << 31) - counts, kind="stable")
    ranks = (
        np.arange(len(row_idx))
        - np.searchsorted(row_idx, np.arange(len(texts)))[row_idx]
    )
    in_profile = ranks < size
    return row_idx[in_profile], keys[order[in_profile]] & _NGRAM_MASK, ranks[in_profile]
