"""Spelling normalization: map each rare word to a much more frequent word at edit distance 1.

Two such neighbours are identical outside the substring where they first differ. Spark therefore
blocks the vocabulary into candidate groups (*families*) that match outside one half of the word,
and recursively splits that unmatched substring when a family is too large for a task. Each family's
substrings are searched with a bit-sliced position index. Every neighbour pair belongs to exactly
one family, so tasks emit only a count and the best match per word and never shuffle the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substr,
    translate,
    when,
)

from tillhouse.llm.corpus import Corpus
from tillhouse.llm.position_index import PositionIndex
from tillhouse.llm.words import run_starts
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import Materializer, materialize, scratch_tables

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
# A family is split while its word count or unmatched substring width exceeds these limits.
FAMILY_WORDS, FAMILY_WIDTH = 4096, 64

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FAMILY_KEY = ["width", "before", "after"]
_NEAR_WORDS_SCHEMA = "word string, n_near long, best_n long, best string"


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LETTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z are lowercased. Null and empty texts produce no rows, and long texts are not truncated.
    Input rows are not deduplicated, and null ids are preserved.
    """
    matches = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}+"), 0)
    words = Corpus(docs, id_col, text_col).rows.select(
        "doc_id", explode(matches).alias("word")
    )
    # For ASCII words, lower is equivalent to translate and much faster.
    ascii_lower = when(length("word") == octet_length("word"), lower("word"))
    lowercased = ascii_lower.otherwise(translate("word", _CAPITALS, _CAPITALS.lower()))
    return words.withColumn("word", lowercased)


def group_spellings(
    words: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_frequency_ratio: int = 10,
    word_col: str = "word",
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n`` is its frequency, and ``n_near`` counts the words that differ by exactly one inserted,
    deleted or substituted code point. The most frequent of these (lexicographically first on ties)
    is its ``form`` if that word's frequency ``form_n`` is at least ``min_frequency_ratio * n``;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself.

    Words may be of any length and script. Null and empty words and all other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if min_length < 1 or min_frequency_ratio < 2:
        raise ValueError("min_length must be at least 1, and dominance at least 2")
    corpus = Corpus(words)
    counts = (
        corpus.hidden.groupBy(corpus.column(word_col).alias("word"))
        .count()
        .toDF("word", "n")
    )
    # Filter on length after aggregating, so Spark does not evaluate the word expression twice.
    is_eligible = when(col("n") >= min_count, length("word") >= min_length)
    with scratch_tables(corpus.spark) as store:
        vocabulary = store(counts.where(is_eligible))
        neighbours = _find_near_words(
            _build_candidate_families(vocabulary, min_length, store)
        )
        meets_ratio = col("best_n") >= min_frequency_ratio * col("n")
        word_forms = store(
            vocabulary.join(neighbours.hint("merge"), "word", "left").select(
                "word",
                when(meets_ratio, col("best")).alias("form"),
                "n",
                coalesce("n_near", lit(0)).alias("n_near"),
                when(meets_ratio, col("best_n")).alias("form_n"),
            )
        )
        with_roots = word_forms.join(
            _resolve_roots(word_forms, store).hint("merge"), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _build_candidate_families(
    vocabulary: DataFrame, min_length: int, store: Materializer
) -> DataFrame:
    """Return one row per word and family, dropping families with no candidate pairs.

    Each word is split into a prefix (``before``), an unmatched substring (``stretch``) and a suffix
    (``after``). The substring has ``width`` characters, or ``width + 1`` when the word is grouped
    with words one character shorter.
    """
    word_length = length("word")
    members = vocabulary.select(
        "n",
        explode(
            sequence(greatest(word_length - 1, lit(min_length)), word_length)
        ).alias("width"),
        lit("").alias("before"),
        col("word").alias("stretch"),
        lit("").alias("after"),
    )
    is_large = (count("*") > FAMILY_WORDS) | (col("width") > FAMILY_WIDTH)
    has_pairs = (count("*") > 1) & bool_or(length("stretch") == col("width"))
    finalized = []
    while True:
        members = _split_families(members)
        families = members.groupBy(*_FAMILY_KEY).agg(
            (is_large & (col("width") > 1)).alias("is_large"),
            has_pairs.alias("has_pairs"),
        )
        families = store(families.where("has_pairs").drop("has_pairs"))
        members = join_lookup(members, families, _FAMILY_KEY)
        if families.where("is_large").isEmpty():
            return union_feeds(*finalized, members).drop("is_large")
        members = store(members)
        finalized.append(members.where("NOT is_large"))
        members = members.where("is_large")


def _split_families(members: DataFrame) -> DataFrame:
    """Explode each member into two rows, leaving the left or right half of ``stretch`` unmatched."""

    def build_half(
        width: Column, prefix: Column, middle: Column, suffix: Column
    ) -> Column:
        fields = {"width": width, "before": prefix, "stretch": middle, "after": suffix}
        return struct(*(column.alias(name) for name, column in fields.items()))

    prefix, middle, suffix = map(col, ("before", "stretch", "after"))
    left_width = shiftright("width", 1)
    right_width = col("width") - left_width
    split_pos = length(middle) - right_width
    halves = array(
        build_half(
            left_width,
            prefix,
            left(middle, split_pos),
            concat(substr(middle, split_pos + 1), suffix),
        ),
        build_half(
            right_width,
            concat(prefix, left(middle, left_width)),
            substr(middle, left_width + 1),
            suffix,
        ),
    )
    return members.select("n", inline(halves)).where("width > 0")


def _find_near_words(members: DataFrame) -> DataFrame:
    """Return the neighbour count, ``best`` match and its frequency for each word with neighbours."""
    word = concat("before", "stretch", "after")
    members = members.repartition(*_FAMILY_KEY).withColumn("word", word)
    # This sort order makes a word's first neighbour in the index its best match.
    members = members.sortWithinPartitions(*_FAMILY_KEY, desc("n"), "word")
    best = F.min(struct((-col("best_n")).alias("rank"), "best"))
    return (
        members.mapInArrow(_search_families, _NEAR_WORDS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near"), F.max("best_n"), best["best"])
        .toDF("word", "n_near", "best_n", "best")
    )


def _search_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each batch of families and find each word's neighbours within its family's bit range."""
    for members in _batch_by_family(batches):
        width = members["width"][0].as_py()
        starts = _family_starts(members)
        sizes = np.diff(starts, append=len(members))
        code_points = np.array(members["stretch"].to_pylist(), f"<U{width + 1}").view(
            np.uint32
        )
        is_long = pc.utf8_length(members["stretch"]).to_numpy() > width
        index = PositionIndex(code_points.reshape(len(members), -1), is_long)
        at_end = pc.binary_length(members["after"]).to_numpy() == 0
        counts, first_matches = index.near(
            *np.repeat([starts, starts + sizes], sizes, axis=1), at_end
        )
        matched = np.flatnonzero(counts)
        word = members["word"].take(matched)
        best = members.take(first_matches[matched])
        yield pa.record_batch(
            {
                "word": word,
                "n_near": counts[matched],
                "best_n": best["n"],
                "best": best["word"],
            }
        )


def _family_starts(members: pa.RecordBatch) -> np.ndarray:
    return run_starts(
        *(members[name].dictionary_encode().indices.to_numpy() for name in _FAMILY_KEY)
    )


def _batch_by_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted partition so that each batch holds complete families of a single width."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_start = int(_family_starts(members)[-1])
        starts = run_starts(members["width"].to_numpy()[:last_start]).tolist()
        yield from (
            members[start:end] for start, end in zip(starts, [*starts[1:], last_start])
        )
        pending = [members[last_start:]]
    yield from pending


def _resolve_roots(word_forms: DataFrame, store: Materializer) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Frequencies grow along a chain, so chains are short.
    """
    roots = word_forms.where("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = store(
            join_lookup(roots, roots.toDF("root", "onward"), "root", "left")
        )
        roots = next_hops.select("word", coalesce("onward", "root").alias("root"))
        if next_hops.where("onward IS NOT NULL").isEmpty():
            return roots
