"""Gold layer: one fact row per purchase and line pair that shares an invoice."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.functions.numbers import sum_or_zero, to_money
from tillhouse.operators.frames import (
    preview_rows,
    project_contract,
    stamp_load_time,
    union_feeds,
)
from tillhouse.operators.joins import join_header_lines, join_lookup
from tillhouse.plans.counting import CountingWriter
from tillhouse.schema import (
    CANCELLED,
    FACT_COLUMNS,
    FACT_LINE_COLUMNS,
    FACT_PURCHASE_COLUMNS,
    INVOICE,
    LOAD_TIME,
)
from tillhouse.sources.storage import read_table

log = logging.getLogger(__name__)


def fact_rows(
    purchases: DataFrame, details: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join silver purchases to their lines. Unmatched rows are dropped and duplicates fan out.

    Purchase columns listed in ``keep`` are appended after the fact columns.
    """
    headers = project_contract(purchases, (*FACT_PURCHASE_COLUMNS, *keep))
    lines = project_contract(details, (INVOICE, *FACT_LINE_COLUMNS))
    return join_header_lines(headers, lines, INVOICE).select(*FACT_COLUMNS, *keep)


def gold_fact(
    purchases: DataFrame, details: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build the gold fact table, including the load timestamp."""
    return stamp_load_time(fact_rows(purchases, details), LOAD_TIME, loaded_at)


def fact_preview(purchases: DataFrame, details: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary fact rows (all if there are fewer) without running the full join.

    Only invoice numbers are shuffled, to find ``n`` that appear on both sides. Each of their
    lines produces at least one fact row, so ``n`` such lines are enough.
    """
    on_both_sides = least("purchase_rows", "line_rows") > 0
    matched = count_rows_per_invoice(purchases, details).where(on_both_sides)
    invoices = matched.select(INVOICE).dropna().limit(n)
    lines = details.join(broadcast(invoices), INVOICE, "left_semi").limit(n)
    joined = purchases.join(
        broadcast(lines.select(INVOICE, *FACT_LINE_COLUMNS)), INVOICE
    )
    return stamp_load_time(preview_rows(joined.select(*FACT_COLUMNS), n), LOAD_TIME)


def store_gold_fact(
    spark: SparkSession,
    root: str,
    write: CountingWriter,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite ``root/gold_fact`` from the stored silver tables, and log counts and ten rows.

    The join runs once and no input is rescanned: the counts are those ``write`` recorded for this
    table and the earlier ones, and the preview reads the written output.
    """
    silver = (
        read_table(spark, f"{root}/silver_{name}") for name in ("purchases", "details")
    )
    fact = write(gold_fact(*silver, loaded_at), f"{root}/gold_fact")
    for name, counts in write.counts.items():
        log.info("%s has %d rows, %d of them without an invoice", name, *counts)
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    for row in preview_rows(fact).select(row_json).collect():
        log.info("gold_fact row: %s", row[0])
    return fact


def count_rows_per_invoice(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Count ``purchase_rows`` and ``line_rows`` per invoice. Null invoices form one group."""
    combined = union_feeds(
        purchases.select(INVOICE, lit(True).alias("is_purchase")),
        details.select(INVOICE, lit(False).alias("is_purchase")),
    )
    return combined.groupBy(INVOICE).agg(
        count_if("is_purchase").alias("purchase_rows"),
        count_if(~col("is_purchase")).alias("line_rows"),
    )


def layer_row_counts(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Count the input and output rows of the fact join without running it."""
    fact_count = when(col(INVOICE).isNotNull(), col("purchase_rows") * col("line_rows"))
    totals = count_rows_per_invoice(purchases, details).agg(
        sum_or_zero(col("purchase_rows")).alias("silver_purchases"),
        sum_or_zero(col("line_rows")).alias("silver_details"),
        sum_or_zero(fact_count).alias("gold_fact"),
    )
    return totals.unpivot([], totals.columns, "table_name", "row_count")


def exclude_cancelled(purchases: DataFrame) -> DataFrame:
    """Keep the purchases or invoices that count as sales, dropping cancelled and null statuses."""
    return purchases.where(col("estado") != CANCELLED)


def weighted_fact(
    purchases: DataFrame,
    details: DataFrame,
    purchase_columns: Sequence[str],
    line_columns: Sequence[str],
) -> DataFrame:
    """Build a weighted projection of the fact for reports that only need additive measures.

    Purchases are pre-aggregated by invoice and ``purchase_columns``, so duplicates increase a
    row's weight instead of fanning out the join. ``fact_rows``, ``units`` and ``amount`` are each
    row's contribution to the totals over the full fact.
    """
    headers = purchases.groupBy(INVOICE, *purchase_columns).agg(
        count("*").alias("fact_rows")
    )
    lines = details.select(INVOICE, *line_columns, "unidades", "subtotal")
    weight = col("fact_rows")
    return join_lookup(lines, headers, INVOICE).select(
        INVOICE,
        *purchase_columns,
        *line_columns,
        weight,
        (coalesce("unidades", lit(0)) * weight).alias("units"),
        (to_money(col("subtotal")) * weight).alias("amount"),
    )
