"""Market basket analysis. A basket is the set of products on one invoice."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
)

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tillhouse.schema import INVOICE
from tillhouse.sources.storage import materialize


def _basket_contents(details: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products per invoice and the total number of baskets."""
    contents = details.select(
        col(INVOICE).alias("basket"), col("producto").alias("name")
    )
    is_valid = is_non_empty(col("basket")) & is_non_empty(col("name"))
    contents = materialize(contents.distinct().where(is_valid))
    return contents, contents.select("basket").distinct().count()


def basket_pairs(details: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` baskets, with confidence and lift."""
    contents, basket_count = _basket_contents(details)
    baskets = Baskets.of(contents, min_baskets)
    pairs = frequent_pairs(baskets)
    for side in ("a", "b"):
        product = struct("name", "baskets").alias(f"product_{side}")
        pairs = pairs.join(baskets.items.select(col("item").alias(side), product), side)

    first = least("product_a", "product_b")
    second = greatest("product_a", "product_b")
    pair_count = col("baskets")
    return pairs.select(
        first["name"].alias("producto_a"),
        second["name"].alias("producto_b"),
        pair_count,
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
        (pair_count / first["baskets"]).alias("confidence_ab"),
        (pair_count / second["baskets"]).alias("confidence_ba"),
        (
            pair_count
            * float(basket_count)
            / (first["baskets"].cast("double") * second["baskets"])
        ).alias("lift"),
    )


def frequent_itemsets(
    details: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that meet both support thresholds."""
    contents, basket_count = _basket_contents(details)
    baskets = Baskets.of(
        contents, max(min_baskets, math.ceil(min_support * basket_count))
    )
    return (
        frequent_sets(baskets, max_size)
        .withColumn("item", explode("items"))
        .join(baskets.items.select("item", "name"), "item")
        .groupBy("items", "baskets")
        .agg(array_sort(collect_list("name")).alias("productos"))
        .select(
            "productos",
            size("items").alias("set_size"),
            "baskets",
            try_divide("baskets", lit(basket_count)).alias("support"),
        )
    )
