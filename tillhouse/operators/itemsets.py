"""Exact frequent pair and itemset mining for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize

# Approximate limit on items per array. Baskets above it are "large" and are split into blocks.
BLOCK_SIZE = 256
_MAX_DEFERRED_BASKETS = 8


@dataclass(frozen=True)
class Baskets:
    """An index of the items that appear in at least ``min_baskets`` baskets (minimum support).

    ``items`` has ``item``, ``name`` and ``baskets``; ``entries`` has ``basket`` and ``item``.
    Item IDs increase with frequency, so itemsets grow from their rarest item to limit candidates.
    """

    items: DataFrame
    entries: DataFrame
    min_baskets: int

    @classmethod
    def of(cls, basket_items: DataFrame, min_baskets: int) -> Baskets:
        """Build the index from a DataFrame of distinct ``basket`` and ``name`` pairs."""
        counts = basket_items.groupBy("name").agg(count("*").alias("baskets"))
        frequent = counts.where(col("baskets") >= min_baskets).orderBy(
            "baskets", "name"
        )
        items = materialize(frequent.withColumn("item", monotonically_increasing_id()))
        entries = join_lookup(basket_items, items.select("name", "item"), "name")
        return cls(items, materialize(entries.select("basket", "item")), min_baskets)


def frequent_pairs(baskets: Baskets, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return all frequent item pairs ``a < b`` with their support count in ``baskets``.

    To avoid enumerating every pair in a huge basket, each item defers its largest baskets. With
    minimum support n, deferring fewer than n per item still generates every frequent pair. Only
    the generated pairs are then looked up in the deferred baskets to get exact counts.
    """
    sizes = baskets.entries.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(sizes.where(col("size") > block_size))
    small_entries = join_lookup(baskets.entries, large_baskets, "basket", "left_anti")
    large_entries = materialize(join_lookup(baskets.entries, large_baskets, "basket"))

    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = materialize(
        large_entries.withColumn("place", row_number().over(size_window))
        .where(col("place") <= min(baskets.min_baskets - 1, _MAX_DEFERRED_BASKETS))
        .select("basket", "item")
    )
    candidates = union_feeds(
        _pairs_within_blocks(
            small_entries.groupBy("basket").agg(collect_list("item").alias("items"))
        ),
        _pairs_by_tile(
            large_entries.join(deferred, ["basket", "item"], "left_anti"), block_size
        ),
    )
    pair_counts = candidates.groupBy("a", "b").agg(count("*").alias("baskets"))
    return _add_deferred_basket_counts(
        pair_counts, deferred, large_entries, baskets.min_baskets
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(array_sort("items").alias("items")).select(
        "items", posexplode("items").alias("place", "a")
    )
    later_items = F.slice("items", col("place") + 2, F.size("items"))
    return exploded.select("a", explode(later_items).alias("b"))


def _pairs_by_tile(entries: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs by splitting large baskets into blocks, with one join key per block pair."""
    blocks = (
        entries.withColumn("blocks", ceil(col("size") / block_size))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    tiles = blocks.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    lower = tiles.where(col("block") < col("partner"))
    upper = tiles.where(col("block") > col("partner")).select(
        "basket",
        col("partner").alias("block"),
        col("block").alias("partner"),
        col("items").alias("others"),
    )
    cross_block_pairs = (
        lower.join(upper.hint("merge"), ["basket", "block", "partner"])
        .select(explode("items").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )
    return union_feeds(_pairs_within_blocks(blocks), cross_block_pairs)


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, large_entries: DataFrame, min_baskets: int
) -> DataFrame:
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("held")
    )
    for side in ("a", "b"):
        pairs = pairs.join(deferred_by_item.toDF(side, f"held_{side}"), side, "left")
    deferred_baskets = array_union(
        *(coalesce(f"held_{side}", array()) for side in ("a", "b"))
    )
    candidates = pairs.where(
        col("baskets") + F.size(deferred_baskets) >= min_baskets
    ).select("a", "b", "baskets", explode_outer(deferred_baskets).alias("basket"))
    for side in ("a", "b"):
        members = large_entries.select("basket", col("item").alias(side))
        flagged = members.withColumn(f"has_{side}", lit(True))
        candidates = candidates.join(flagged, ["basket", side], "left")
    support = F.max("baskets") + count_if(col("has_a") & col("has_b"))
    pair_counts = candidates.groupBy("a", "b").agg(support.alias("baskets"))
    return pair_counts.where(col("baskets") >= min_baskets)


def frequent_sets(baskets: Baskets, max_size: int) -> DataFrame:
    """Return all frequent itemsets of size 2 to ``max_size`` as sorted ``items`` and ``baskets``.

    Only pairs are enumerated from baskets. A larger itemset is a candidate only if all its subsets
    are frequent (Apriori), and is counted by looking up its last item in baskets with its prefix.
    """
    pairs = materialize(frequent_pairs(baskets))
    levels = [pairs.select(array("a", "b").alias("items"), "baskets")]
    occurrences = None
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], pairs, size))
        if candidates.isEmpty():
            break
        if occurrences is None:
            singletons = baskets.entries.select("basket", array("item").alias("items"))
            prefix_pairs = candidates.select(
                F.slice("items", 1, 1).alias("items"),
                element_at("items", 2).alias("item"),
            )
            occurrences = _extend(singletons, prefix_pairs.distinct(), baskets.entries)
        occurrences = _extend(occurrences, candidates, baskets.entries)
        if size < max_size:
            occurrences = materialize(occurrences)
        counts = occurrences.groupBy("items").agg(count("*").alias("baskets"))
        levels.append(materialize(counts.where(col("baskets") >= baskets.min_baskets)))
    return union_feeds(*levels)


def _extend_itemset() -> Column:
    return array_append("items", col("item"))


def _generate_candidates(
    previous_level: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    """Pair frequent ``items`` with one more ``item``, pruning sets with an infrequent subset."""
    candidates = (
        previous_level.select("items", element_at("items", -1).alias("a"))
        .join(pairs.select("a", col("b").alias("item")), "a")
        .select("items", "item")
    )
    frequent_subsets = previous_level.select(col("items").alias("subset"))
    for position in range(1, size):
        subset = array_remove(_extend_itemset(), element_at("items", position))
        candidates = candidates.withColumn("subset", subset).join(
            frequent_subsets, "subset", "left_semi"
        )
    return candidates.select("items", "item")


def _extend(
    occurrences: DataFrame, extensions: DataFrame, entries: DataFrame
) -> DataFrame:
    """Extend each occurrence of ``items`` with ``item`` if its basket also contains that item."""
    candidates = join_lookup(occurrences, extensions, "items")
    matched = candidates.join(entries, ["basket", "item"], "left_semi")
    return matched.select("basket", _extend_itemset().alias("items"))
