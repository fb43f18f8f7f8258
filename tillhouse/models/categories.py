"""Predict the category of a new product from the words in its name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    struct,
    to_date,
    when,
)

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize

# Smoothing term added to each token's total weight, to discount rare tokens.
_PRIOR_WEIGHT = 0.5


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    """Explode ``producto`` into one row per token, then drop it to avoid quadratic output size.

    Earlier tokens get higher weights because names start with the product type.
    """
    tokens = regexp_extract_all(lower("producto"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        products.select("*", posexplode(tokens).alias("place", "word"))
        .withColumn("emphasis", 1 / F.pow(col("place") + 1, 2))
        .drop("producto", "place")
    )


def _top_category_by_weight(weight: Column) -> Column:
    """Return a group's ``categoria`` with the highest non-null weight, breaking ties by name."""
    is_valid = col("categoria").isNotNull() & weight.isNotNull()
    return F.min(when(is_valid, struct(-weight, "categoria")))["categoria"]


def predict_categories(details: DataFrame, cutoff: date) -> DataFrame:
    """Return the stated and predicted category of each product first received from ``cutoff`` on.

    Each token votes for the categories of the earlier products that contain it. Tokens specific to
    one category outweigh those spread across many, such as brands, and rare tokens are discounted.
    Names with no known tokens fall back to the category with the most products.
    """
    category = nullif(col("categoria"), lit("")).alias("categoria")
    is_known = (to_date("received_at") < cutoff).alias("is_known")
    named_lines = details.where(is_non_empty(col("producto")))
    category_counts = named_lines.groupBy("producto", category, is_known).count()
    count = col("count")
    products = materialize(
        category_counts.groupBy("producto")
        .agg(
            bool_or("is_known").alias("is_known"),
            _top_category_by_weight(when(col("is_known"), count)).alias("categoria"),
            _top_category_by_weight(count).alias("stated_categoria"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    training_data = products.dropna(subset=["categoria"]).select(
        "producto", "categoria"
    )
    new_products = products.where(~col("is_known")).select(
        "id", "producto", "stated_categoria"
    )

    total_weight = F.sum("weight").over(Window.partitionBy("word"))
    vote = F.pow(col("weight") / (total_weight + _PRIOR_WEIGHT), 2)
    # Materialize both join sides, since Spark estimates exploded rows at the size of their input.
    token_votes = materialize(
        _tokenize_product_names(training_data)
        .groupBy("word", "categoria")
        .agg(F.sum("emphasis").alias("weight"))
        .select("word", "categoria", vote.alias("vote"))
    )
    product_votes = join_lookup(
        materialize(_tokenize_product_names(new_products.select("id", "producto"))),
        token_votes,
        "word",
    )
    top_categories = (
        product_votes.groupBy("id", "categoria")
        .agg(
            F.sum((col("vote") * col("emphasis")).cast("decimal(18,12)")).alias("score")
        )
        .groupBy("id")
        .agg(_top_category_by_weight(col("score")).alias("elected"))
    )
    fallback_category = (
        training_data.groupBy("categoria")
        .count()
        .agg(_top_category_by_weight(count))
        .first()[0]
    )
    prediction = coalesce("elected", lit(fallback_category).cast("string")).alias(
        "predicted_categoria"
    )
    return new_products.join(top_categories, "id", "left").select(
        "producto", "stated_categoria", prediction
    )
