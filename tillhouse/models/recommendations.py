"""Recommend products that a customer has not bought yet but is likely to buy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    sequence,
    struct,
)

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_header_lines, join_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.gold import exclude_cancelled
from tillhouse.schema import INVOICE
from tillhouse.sources.storage import materialize

# Weight of the global popularity prior in a customer's preferences, in purchased products.
_PRIOR_PRODUCTS = 8


def recommend_products(
    purchases: DataFrame, details: DataFrame, cutoff: date, n: int = 10
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, based on orders before ``cutoff``.

    A product's score is the customer's share of purchases in its ``shelf`` (category and
    subcategory), smoothed towards the global share, times the product's share of that shelf's
    buyers. The ranking within a shelf is the same for all customers, so only its top products
    need to be scored.
    """
    history = materialize(_purchase_history(purchases, details, cutoff))
    catalogue = _build_product_catalogue(history)
    product_shelves = catalogue.select("producto", "shelf")
    purchased = materialize(
        join_lookup(history.drop("shelf").distinct(), product_shelves, "producto")
    )
    shelf_counts = materialize(
        purchased.groupBy("cliente_id", "shelf").agg(count("*").alias("owned"))
    )

    def generate_candidates(purchase_counts: DataFrame, *join_keys: str) -> DataFrame:
        """Take a ranking's top ``n + owned`` products, so n remain after excluding purchases."""
        ranks = explode(sequence(lit(1).cast("long"), col("owned") + n))
        return join_lookup(
            purchase_counts.withColumn(join_keys[-1], ranks), catalogue, join_keys
        )

    overall_counts = shelf_counts.groupBy("cliente_id").agg(
        F.sum("owned").alias("owned")
    )
    popularity_score = _PRIOR_PRODUCTS * col("overall_share")
    affinity_score = col("owned") * col("shelf_share")
    candidates = union_feeds(
        generate_candidates(shelf_counts, "shelf", "shelf_place").withColumn(
            "score", affinity_score + popularity_score
        ),
        generate_candidates(overall_counts, "overall_place").withColumn(
            "score", popularity_score
        ),
        purchased,
    )
    rank_window = Window.partitionBy("cliente_id").orderBy(desc("score"), "producto")
    return (
        candidates.groupBy("cliente_id", "producto")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .where(~col("is_owned"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= n)
        .select("cliente_id", "position", "producto")
    )


def _purchase_history(
    purchases: DataFrame, details: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct (customer, product, shelf) combinations purchased before ``cutoff``."""
    past_purchases = exclude_cancelled(purchases).where(col("fecha_orden") < cutoff)
    orders = past_purchases.select(INVOICE, "cliente_id").dropna().distinct()
    shelf = lower(concat_ws("/", "categoria", "subcategoria")).alias("shelf")
    lines = details.where(is_non_empty(col("producto"))).select(
        INVOICE, "producto", shelf
    )
    return join_header_lines(orders, lines, INVOICE).drop(INVOICE).distinct()


def _build_product_catalogue(history: DataFrame) -> DataFrame:
    """Return each product's most frequent shelf, and its shelf and overall rank and buyer share."""
    most_frequent_shelf = F.max(struct("count", "shelf"))["shelf"]
    products = (
        history.groupBy("producto", "shelf")
        .count()
        .groupBy("producto")
        .agg(most_frequent_shelf.alias("shelf"), F.sum("count").alias("buyers"))
        .withColumn("descending", -col("buyers"))
    )
    for scope, partition_keys in (("shelf", ["shelf"]), ("overall", [])):
        ranked = (
            OrderedGroups.of(products, partition_keys, ["descending", "producto"])
            .numbered(f"{scope}_place")
            .running_total(col("buyers"), "so_far", total_as="all_buyers")
        )
        share = col("buyers") / col("all_buyers")
        products = ranked.rows.withColumn(f"{scope}_share", share).drop(
            "so_far", "all_buyers"
        )
    return materialize(products.drop("descending", "buyers"))
