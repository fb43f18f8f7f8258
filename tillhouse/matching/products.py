"""Resolve retailers' spelling variants to one canonical name per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.text import fold_text, is_non_empty
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.near_match import find_pairs_one_edit_apart
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialize, scratch_tables

# A parent name must appear on at least this many times as many line items as its variant.
_MIN_PARENT_FREQUENCY_RATIO = 3
# A single word, such as "Mesa", is a product type and too generic to match as a prefix.
_MIN_STEM_WORDS = 2


def consolidate_names(details: DataFrame) -> DataFrame:
    """Map each ``producto`` to its ``canonical_producto``, with the match type in ``match``.

    - ``canonical``: the product's most frequent spelling.
    - ``restyled``: differs from the canonical name only in case, accents, punctuation or symbols.
    - ``lengthened``: another name plus a suffix, either much rarer than that name or seen only
      once. The suffix may contain a model code only if the shorter name also has one.
    - ``misspelt``: one edit away from a much more frequent name with the same model codes.

    Each name has at most one parent, which is always more frequent or shorter. Variants therefore
    form trees rooted at canonical names, and are never merged just for resembling each other.
    """
    spellings = materialize(
        details.groupBy("producto")
        .agg(count("*").alias("lines"))
        .where(is_non_empty(col("producto")))
        .withColumn("name", _normalize_name(col("producto")))
    )
    names = materialize(
        spellings.groupBy("name").agg(
            F.sum("lines").alias("lines"),
            F.min(struct(-col("lines"), "producto"))["producto"].alias("spelling"),
        )
    )
    # Repartition first: names are stored in few files but explode to a row per word and character.
    repartitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), "name"
    )
    candidates = union_feeds(
        _match_by_prefix(repartitioned), _match_misspellings(repartitioned)
    )
    best_match = F.max(struct(length("parent"), "parent_lines", "parent", "match"))
    parents = candidates.groupBy("name").agg(
        best_match["parent"].alias("parent"), best_match["match"].alias("match")
    )

    roots = _resolve_roots(parents)
    with_roots = join_lookup(spellings, roots, "name", "left")
    canonical = names.select(
        col("name").alias("root"), col("spelling").alias("canonical")
    )
    with_canonical = join_lookup(
        with_roots.withColumn("root", coalesce("parent", "name")), canonical, "root"
    )
    default_match = when(col("producto") == col("canonical"), "canonical").otherwise(
        "restyled"
    )
    return with_canonical.select(
        "producto",
        col("canonical").alias("canonical_producto"),
        coalesce("match", default_match).alias("match"),
        "lines",
    )


def _normalize_name(name: Column) -> Column:
    """Fold case and accents and keep alphanumeric words; return ``name`` as is if it has none."""
    normalized = trim(regexp_replace(fold_text(name), r"[^\p{L}\p{N}]+", " "))
    return coalesce(nullif(normalized, lit("")), name)


def _extract_model_codes(column_name: str) -> Column:
    return regexp_extract_all(column_name, lit(r"(?<!\S)[^\s\d]*+\d\S*+"), 0)


def _as_parents(names: DataFrame) -> DataFrame:
    return names.select(col("name").alias("parent"), col("lines").alias("parent_lines"))


def _match_by_prefix(names: DataFrame) -> DataFrame:
    """Find candidate parents by joining on the hash of every word prefix of each name.

    Prefix rows carry only a hash of the full name, to avoid growing quadratically with its length.
    They are materialized because Spark estimates exploded rows at the size of their input and may
    otherwise broadcast them.
    """
    names = names.withColumn("id", xxhash64("name"))
    word_count = size(split("name", " "))
    prefix = expr("substring_index(name, ' ', words)")
    prefixes = materialize(
        names.where(word_count > _MIN_STEM_WORDS)
        .withColumn("words", explode(sequence(lit(_MIN_STEM_WORDS), word_count - 1)))
        .select("id", xxhash64(prefix).alias("stem"))
    )
    parents = _as_parents(names).withColumn("stem", xxhash64("parent"))
    return (
        join_lookup(prefixes, parents, "stem")
        .join(names.hint("merge"), "id")
        .where(col("name").startswith(concat("parent", lit(" "))))
        .where(
            (size(_extract_model_codes("parent")) > 0)
            | (size(_extract_model_codes("name")) == 0)
        )
        .where(
            (col("parent_lines") >= col("lines") * _MIN_PARENT_FREQUENCY_RATIO)
            | (col("lines") == 1)
        )
        .select("name", "parent", "parent_lines", lit("lengthened").alias("match"))
    )


def _match_misspellings(names: DataFrame) -> DataFrame:
    with_codes = names.select(_extract_model_codes("name").alias("codes"), "name")
    similar_pairs = find_pairs_one_edit_apart(with_codes, "codes", "name")
    both_directions = array(
        struct(col("text_a").alias("name"), col("text_b").alias("parent")),
        struct(col("text_b").alias("name"), col("text_a").alias("parent")),
    )
    return (
        similar_pairs.select(inline(both_directions))
        .join(names.select("name", "lines"), "name")
        .join(_as_parents(names), "parent")
        .where(col("parent_lines") >= col("lines") * _MIN_PARENT_FREQUENCY_RATIO)
        .select("name", "parent", "parent_lines", lit("misspelt").alias("match"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each parent to its root by pointer jumping. Each iteration halves the tree depth."""
    with scratch_tables(parents.sparkSession) as write_scratch:
        while True:
            parents = write_scratch(parents)
            grandparents = parents.select("name", "parent").toDF(
                "parent", "grandparent"
            )
            joined = join_lookup(parents, grandparents, "parent", "left")
            if joined.dropna(subset=["grandparent"]).isEmpty():
                return materialize(parents)
            next_parent = coalesce("grandparent", "parent").alias("parent")
            parents = joined.select("name", next_parent, "match")
