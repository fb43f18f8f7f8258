"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)


def find_pairs_one_edit_apart(
    df: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Return ``block_col``, ``text_a`` and ``text_b`` once per unordered match within a block.

    ``df`` must be deduplicated. Each string is keyed by itself and by its single-character
    deletion variants. Two strings differ by a substitution if deleting the same position gives
    the same variant, and by an insertion if one is a variant of the other. The join therefore
    yields only true matches, and alphabet size bounds the strings per key, even for common first
    names. Variants are shuffled as hashes, so shuffle size is linear in string length.
    """
    delete_pos = col("cut")
    df = df.select(xxhash64(block_col, text_col).alias("id"), block_col, text_col)
    variant = when(delete_pos == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), delete_pos, lit(1))
    )
    keyed = (
        df.withColumn("cut", explode(sequence(lit(0), length(text_col))))
        .select(xxhash64(block_col, variant).alias("key"), "cut", "id")
        .groupBy("key", "id")
        .agg(F.min("cut").alias("first"), F.max("cut").alias("last"))
        .hint("merge")
    )
    # All deletions in a run of equal characters give the same variant, so one row covers the run.
    a = keyed.toDF("key", "a", "first_a", "last_a")
    b = keyed.toDF("key", "b", "first_b", "last_b")
    is_substitution = expr("a < b AND first_a <= last_b AND first_b <= last_a")
    is_insertion = expr("first_a = 0 AND first_b > 0")
    return (
        a.join(b, "key")
        .where(is_substitution | is_insertion)
        .select("a", "b")
        .distinct()
        .join(df.toDF("a", block_col, "text_a"), "a")
        .join(df.toDF("b", block_col, "text_b"), ["b", block_col])
        .where(levenshtein("text_a", "text_b", 1) == 1)
        .select(block_col, "text_a", "text_b")
    )
