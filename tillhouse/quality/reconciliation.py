"""Checks for rows dropped or duplicated by the fact join, and for missing or late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    least,
    lit,
    struct,
    substring_index,
    to_date,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import (
    is_valid_amount,
    discrete_percentile,
    sum_money,
    to_money,
)
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schema import (
    INVOICE,
    NUMBERED_INVOICE,
    SILVER_PURCHASE_COLUMNS,
    SOURCE_FILE,
)


def find_unmatched_invoices(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Find invoices present on only one side of the join, plus each side's null join keys."""
    sides = {"purchase": purchases, "line": details}
    arrivals = union_feeds(
        *(
            df.select(INVOICE, col("received_at").alias(side))
            for side, df in sides.items()
        )
    )

    def summarize_side(side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            count(side).alias("dropped_rows"),
            F.min(side).alias("first_received"),
            F.max(side).alias("last_received"),
        )

    invoices = arrivals.groupBy(INVOICE).agg(
        *(summarize_side(side).alias(side) for side in sides)
    )
    is_unmatched = least("purchase.dropped_rows", "line.dropped_rows") == 0
    return (
        invoices.where(col(INVOICE).isNull() | is_unmatched)
        .select(INVOICE, inline(array(*sides)))
        .where(col("dropped_rows") > 0)
        .select("side", INVOICE, "dropped_rows", "first_received", "last_received")
    )


def duplicate_invoices(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Find invoices with multiple purchase rows, with the cause and the extra fact row count.

    The cause is ``reused`` (different sale IDs), ``revised`` (changed values) or ``repeated``
    (exact duplicates).
    """
    row = struct(*SILVER_PURCHASE_COLUMNS)
    causes = [
        ("reused", F.min("venta_id") != F.max("venta_id")),
        ("revised", F.min(row) != F.max(row)),
    ]
    duplicates = (
        purchases.dropna(subset=[INVOICE])
        .groupBy(INVOICE)
        .agg(
            count("*").alias("purchase_rows"),
            first_matching_label(causes, default="repeated").alias("cause"),
        )
        .where(col("purchase_rows") > 1)
    )
    line_counts = details.groupBy(INVOICE).agg(count("*").alias("line_rows"))
    return (
        duplicates.join(line_counts, INVOICE, "left")
        .fillna({"line_rows": 0})
        .withColumn("surplus_fact_rows", (col("purchase_rows") - 1) * col("line_rows"))
    )


def reconcile_amounts(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Reconcile silver and gold amounts per retailer, accounting for join drops and fan-out."""
    match_counts = purchases.groupBy(INVOICE).agg(count("*").alias("matches"))
    lines = join_lookup(
        details.select(INVOICE, SOURCE_FILE, "subtotal"), match_counts, INVOICE, "left"
    )
    by_join_outcome = lines.groupBy(
        SOURCE_FILE, col(INVOICE).isNull().alias("no_invoice"), "matches"
    ).agg(
        count("*").alias("lines"),
        count_if(~is_valid_amount(col("subtotal"))).alias("unpriced_lines"),
        sum_money(to_money(col("subtotal"))).alias("amount"),
    )
    amount, match_count, no_invoice = map(col, ("amount", "matches", "no_invoice"))
    return by_join_outcome.groupBy(SOURCE_FILE).agg(
        F.sum("lines").alias("lines"),
        F.sum("unpriced_lines").alias("unpriced_lines"),
        sum_money(amount).alias("silver_amount"),
        sum_money(when(no_invoice, amount)).alias("no_invoice_amount"),
        sum_money(when(~no_invoice & match_count.isNull(), amount)).alias(
            "orphan_amount"
        ),
        sum_money(amount * (match_count - 1)).alias("multiplied_amount"),
        sum_money(amount * match_count).alias("gold_amount"),
    )


def find_invoice_number_gaps(purchases: DataFrame) -> DataFrame:
    """Find ranges of missing numbers between consecutive invoices in each series."""
    numbers = purchases.where(col(INVOICE).rlike(NUMBERED_INVOICE)).select(
        substring_index(INVOICE, "-", 1).alias("series"),
        substring_index(INVOICE, "-", -1).try_cast("long").alias("number"),
    )
    ordered = OrderedGroups.of(numbers.distinct(), ["series"], ["number"])
    number = col("number")
    next_number = col("next_number")
    return (
        ordered.following({"next_number": "number"})
        .rows.where(next_number > number + 1)
        .select(
            "series",
            (number + 1).alias("first_missing"),
            (next_number - 1).alias("last_missing"),
            (next_number - number - 1).alias("missing"),
        )
    )


def late_arrivals(
    purchases: DataFrame, details: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Summarize line arrival lag per retailer and month.

    Lag is measured in days from the arrival of the invoice's first purchase row.
    """
    first_arrivals = purchases.groupBy(INVOICE).agg(
        F.min(to_date("received_at")).alias("purchased")
    )
    lines = details.select(
        INVOICE, SOURCE_FILE, to_date("received_at").alias("received")
    )
    lag = col("lag")
    return (
        join_lookup(lines, first_arrivals, INVOICE, "left")
        .withColumn("lag", datediff("received", "purchased"))
        .groupBy(SOURCE_FILE, month_start("received").alias("month"))
        .agg(
            count("*").alias("lines"),
            count_if(lag.isNull()).alias("unmatched"),
            count_if(lag < -tolerance_days).alias("early"),
            count_if(lag > tolerance_days).alias("late"),
            F.min(lag).alias("min_lag"),
            discrete_percentile("lag", 0.5).cast("int").alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
