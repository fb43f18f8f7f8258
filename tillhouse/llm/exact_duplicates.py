"""Exact deduplication using only Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, regexp_replace, unhex

from tillhouse.llm.corpus import ROW_KEY, Corpus
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize, scratch_tables

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 hash used to group texts."""
    return unhex(md5(text))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to mark the smallest id per duplicate group.

    Texts are duplicates if byte-identical after ``collapse_whitespace``, so null equals empty. Only
    texts that share a 128-bit hash are compared, and a hash collision cannot merge different texts.
    Groups are aggregated before each shuffle and joined back with salting to handle skew.

    All rows tied on the smallest id are kept. Null ids sort last, and ``keep_id`` is null only if
    every id in the group is null. Texts are compared in full, regardless of length.
    """
    corpus = Corpus(docs, id_col, text_col)
    normalized_text = collapse_whitespace(col("text"))
    with scratch_tables(corpus.spark) as store:
        hashed_df = store(
            corpus.rows.select(*ROW_KEY, content_hash(normalized_text).alias("hash"))
        )
        duplicate_hashes_df = store(
            hashed_df.groupBy("hash").count().where(col("count") > 1).select("hash")
        )
        candidates_df = store(
            join_lookup(hashed_df, duplicate_hashes_df, "hash", "left_semi").distinct()
        )

        texts_df = corpus.joined(candidates_df, "inner")
        texts_df = store(
            texts_df.select(
                *ROW_KEY, "doc_id", "hash", normalized_text.alias("content")
            )
        )
        groups_df = texts_df.groupBy("hash", "content").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        members_df = join_lookup(texts_df, store(groups_df), ["hash", "content"])
        annotations_df = materialize(
            members_df.select(*ROW_KEY, "keep_id", "group_size").distinct()
        )

    keep_id = coalesce("keep_id", "doc_id")
    return corpus.result(
        corpus.joined(annotations_df),
        keep_id=keep_id,
        group_size=coalesce("group_size", lit(1).cast("long")),
        kept=col("doc_id").eqNullSafe(keep_id),
    )
