"""Price comparisons across offers, retailers and months."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.labels import lookup_literal
from tillhouse.functions.numbers import is_positive
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import MEDIAN, exact_quantiles
from tillhouse.quality.anomalies import mark_price_outliers
from tillhouse.schema import SOURCE_FILE
from tillhouse.sources.storage import checkpoint, materialize

# Maximum number of months for which the price index is solved with a month-by-month matrix.
MAX_MATRIX_MONTHS = 120


def _product_sales(details: DataFrame, by: Column | str) -> DataFrame:
    """Aggregate ``lines``, ``units`` and ``paid`` per product and ``by``, excluding returns."""
    is_sale = (col("unidades") > 0) & is_positive(col("subtotal"))
    return (
        details.where(col("producto").isNotNull() & is_sale)
        .groupBy("producto", by)
        .agg(
            count("*").alias("lines"),
            F.sum("unidades").alias("units"),
            F.sum("subtotal").alias("paid"),
        )
    )


def offer_performance(details: DataFrame) -> DataFrame:
    """Index each offer's prices and quantities against regular sales of the same products."""
    sales = materialize(_product_sales(details, by="oferta_id"))
    lines, units, paid, offer = map(col, ("lines", "units", "paid", "oferta_id"))
    baseline = sales.where(offer.isNull()).select(
        "producto",
        (paid / units).alias("regular_price"),
        (units / lines).alias("regular_quantity"),
    )
    has_baseline = col("regular_price").isNotNull()
    compared_paid = F.sum(when(has_baseline, paid))
    compared_units = F.sum(when(has_baseline, units))
    baseline_paid = F.sum(units * col("regular_price"))
    baseline_units = F.sum(lines * col("regular_quantity"))
    return (
        join_lookup(sales.where(offer.isNotNull()), baseline, "producto", "left")
        .groupBy("oferta_id")
        .agg(
            F.sum(lines).alias("lines"),
            count("*").alias("products"),
            F.sum(units).alias("units"),
            F.sum(when(has_baseline, lines).otherwise(0)).alias("compared_lines"),
            try_divide(compared_paid, baseline_paid).alias("price_index"),
            try_divide(compared_units, baseline_units).alias("units_index"),
        )
    )


def retailer_prices(details: DataFrame) -> DataFrame:
    """Find the lowest and highest median regular price across retailers per product and month."""
    is_regular = col("oferta_id").isNull() & is_positive(col("precio_unitario"))
    regular_lines = details.where(col("producto").isNotNull() & is_regular)
    medians = exact_quantiles(
        regular_lines.withColumn("month", month_start("received_at")),
        ["producto", "month", SOURCE_FILE],
        "precio_unitario",
        {"price": MEDIAN},
    )
    return (
        medians.groupBy("producto", "month")
        .agg(
            count("*").alias("retailers"),
            F.min(struct("price", SOURCE_FILE))[SOURCE_FILE].alias("cheapest"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .where(col("retailers") > 1)
        .withColumn("price_ratio", col("high_price") / col("low_price"))
    )


def price_index(
    details: DataFrame, iterations: int = 30, max_matrix_months: int = MAX_MATRIX_MONTHS
) -> DataFrame:
    """Compute the monthly Geary-Khamis price index relative to the first month, excluding outliers.

    Each iteration has two steps: compute each product's base price as its average price deflated
    by the monthly price levels, then each month's level as its sales divided by their value at
    base prices.
    """
    lines = mark_price_outliers(details, ["unidades", "subtotal", "received_at"])
    month = month_start("received_at").alias("month")
    sales = checkpoint(_product_sales(lines.where(~col("is_outlier")), by=month))
    months = checkpoint(
        sales.groupBy("month").agg(
            F.sum("lines").alias("lines"),
            count("*").alias("products"),
            F.sum("paid").alias("paid"),
        )
    )
    month_rows = (
        months.select("month", "paid").orderBy("month").take(max_matrix_months + 1)
    )
    if not month_rows:
        return months.select(
            "month", "lines", "products", col("paid").alias("price_index")
        )
    if len(month_rows) <= max_matrix_months:
        levels = months.withColumn(
            "level", _price_levels_by_matrix(sales, month_rows, iterations)
        )
    else:
        levels = months.join(_price_levels_by_joins(sales, iterations), "month")
    first_level = (
        levels.where(col("month") == month_rows[0].month).select("level").scalar()
    )
    index = (col("level") / first_level).alias("price_index")
    return levels.select("month", "lines", "products", index)


def _price_levels_by_matrix(
    sales: DataFrame, month_rows: list[Row], iterations: int
) -> Column:
    """Solve for the monthly price levels on the driver using a month-by-month matrix.

    Both steps are linear in 1 / level, so all iterations share a single pass over the products.
    Entry (m, k) is the contribution of month k's sales to month m's value at base prices.
    """
    products = sales.groupBy("producto").agg(
        collect_list(struct("month", "units", "paid")).alias("months"),
        F.sum("units").alias("all_units"),
    )
    entries = (
        products.select("all_units", "months", explode("months").alias("bought"))
        .select("all_units", "bought", explode("months").alias("priced"))
        .groupBy(col("bought.month").alias("row"), col("priced.month").alias("column"))
        .agg(F.sum(col("bought.units") / col("all_units") * col("priced.paid")))
    )
    month_to_index = {row.month: index for index, row in enumerate(month_rows)}
    matrix = np.zeros((len(month_to_index), len(month_to_index)))
    for row, column, value in entries.collect():
        matrix[month_to_index[row], month_to_index[column]] = value

    paid = np.array([row.paid for row in month_rows])
    levels = np.ones(len(month_to_index))
    for _ in range(iterations):
        levels = paid / (matrix @ (1 / levels))
    return lookup_literal(col("month"), dict(zip(month_to_index, levels.tolist())))


def _price_levels_by_joins(sales: DataFrame, iterations: int) -> DataFrame:
    """Solve for the price levels with Spark joins when there are too many months for the matrix."""
    levels = sales.select("month").distinct().withColumn("level", lit(1.0))
    for _ in range(iterations):
        base_prices = (
            join_lookup(sales, levels, "month")
            .groupBy("producto")
            .agg(
                (F.sum(col("paid") / col("level")) / F.sum("units")).alias("base_price")
            )
        )
        level = F.sum("paid") / F.sum(col("units") * col("base_price"))
        with_base_prices = sales.join(base_prices, "producto")
        levels = materialize(
            with_base_prices.groupBy("month").agg(level.alias("level"))
        )
    return levels
