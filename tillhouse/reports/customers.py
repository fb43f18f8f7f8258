"""Customer reports: RFM scores, cohort retention, channel overlap and distinct buyers."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    trunc,
    when,
)

from tillhouse.functions.dates import month_start, format_month
from tillhouse.functions.numbers import MONEY_TYPE, sum_money
from tillhouse.operators.ordered import exact_quantiles
from tillhouse.plans.gold import exclude_cancelled
from tillhouse.schema import IN_STORE, ONLINE
from tillhouse.sources.storage import checkpoint

_QUINTILES = {f"cut_{step}": Fraction(step, 5) for step in range(1, 5)}
# A sketch has 2 ** 14 buckets, which gives a standard error of 0.8%.
_SKETCH_BITS = 14
_ALL = "ALL"


def _customer_sales(orders: DataFrame, as_of: date) -> DataFrame:
    return (
        exclude_cancelled(orders)
        .dropna(subset=["cliente_id"])
        .where(col("fecha_orden") <= as_of)
    )


def customer_value(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last order, invoice count and total amount for each customer."""
    return (
        _customer_sales(invoices, as_of)
        .groupBy("cliente_id")
        .agg(
            datediff(lit(as_of), F.max("fecha_orden")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_money(col("amount")).alias("monetary"),
        )
    )


def rfm_scores(invoices: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the share of customers who rank strictly lower.

    Outranking a fifth of all customers means exceeding the exact first quintile, and so on.
    Comparing against twelve cut points therefore avoids three global sorts.
    """
    customers = checkpoint(customer_value(invoices, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.unpivot(
        [],
        [metric.cast(MONEY_TYPE).alias(score) for score, metric in metrics.items()],
        "score",
        "merit",
    )
    quintiles = exact_quantiles(unpivoted, ["score"], "merit", _QUINTILES).collect()
    cut_points = {row.score: [row[name] for name in _QUINTILES] for row in quintiles}

    def compute_score(score: str) -> Column:
        return sum(
            ((metrics[score] > cut).cast("int") for cut in cut_points.get(score, [])),
            lit(1),
        )

    return customers.withColumns({score: compute_score(score) for score in metrics})


def cohort_retention(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute the retention rate of each monthly cohort by months since the first purchase."""
    active_months = (
        _customer_sales(purchases, as_of)
        .groupBy("cliente_id")
        .agg(collect_set(month_start("fecha_orden")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def channel_overlap(purchases: DataFrame) -> DataFrame:
    """Count customers per quarter by channels used, and store customers who are new to online."""

    def first_order_date(channel: str) -> Column:
        return F.min(when(col("tipo_compra") == channel, col("fecha_orden")))

    customer_quarters = (
        purchases.dropna(subset=["cliente_id", "fecha_orden"])
        .groupBy("cliente_id", trunc("fecha_orden", "quarter").alias("quarter"))
        .agg(
            first_order_date(IN_STORE).alias("in_store"),
            first_order_date(ONLINE).alias("online"),
        )
    )
    in_store = col("in_store")
    online = col("online")
    window = Window.partitionBy("cliente_id")
    is_new_to_online = (online == F.min(online).over(window)) & (
        F.min(in_store).over(window) < online
    )
    return (
        customer_quarters.withColumn("goes_online", is_new_to_online)
        .groupBy("quarter")
        .agg(
            count_if(online.isNull()).alias("store_only"),
            count_if(in_store.isNull()).alias("online_only"),
            count_if(in_store.isNotNull() & online.isNotNull()).alias("both_channels"),
            count_if("goes_online").alias("new_to_online"),
        )
    )


def buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs per month and channel."""
    return (
        purchases.dropna(subset=["cliente_id", "fecha_orden"])
        .groupBy(format_month("fecha_orden").alias("month"), "tipo_compra")
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("cliente_id", _SKETCH_BITS).alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and channel from the sketches, with ``ALL`` totals."""
    totals = sketches.cube("month", "tipo_compra").agg(
        F.sum("purchases").alias("purchases"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )
    return totals.fillna(_ALL, ["month", "tipo_compra"])
