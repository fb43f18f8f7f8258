"""Deduplicate repeated rows, re-sent rows and the change log to the latest row per key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.functions.numbers import (
    is_valid_amount,
    sum_money,
    sum_or_zero,
    to_money,
)
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.latest import get_latest_rows
from tillhouse.plans.silver import clean_details, clean_purchases, detail_conversions
from tillhouse.schema import (
    DELETE,
    FACT_COLUMNS,
    FACT_LINE_COLUMNS,
    FACT_PURCHASE_COLUMNS,
    INVOICE,
    SILVER_DETAIL_COLUMNS,
    SILVER_PURCHASE_COLUMNS,
)
from tillhouse.sources.storage import materialize

# Sort columns that put an invoice's changes in chronological order.
CHANGE_ORDER = ("changed_at", "change_id")

_INVOICE_HEADER = (
    INVOICE,
    "tipo_compra",
    "fecha_orden",
    "estado",
    "cliente_id",
    "tipo_cliente",
    "vendedor",
    "departamento",
    "metodo_pago",
)


def latest_purchases(
    purchases: DataFrame, through: str = SILVER_PURCHASE_COLUMNS[-1]
) -> DataFrame:
    """Return the latest received row per invoice, with the invoice's row count in ``versions``.

    Ties are broken by comparing columns from left to right. Selecting only the columns up to
    ``through`` therefore gives the same values and avoids cleaning and shuffling the rest.
    """
    columns = SILVER_PURCHASE_COLUMNS[: SILVER_PURCHASE_COLUMNS.index(through) + 1]
    rows = purchases.select(*columns, "received_at").dropna(subset=[INVOICE])
    return get_latest_rows(rows, [INVOICE], ["received_at"], "versions")


def latest_details(details: DataFrame) -> DataFrame:
    """Return the latest received row per invoice and line id, with its version count."""
    key = [INVOICE, "detalle_id"]
    rows = details.select(*SILVER_DETAIL_COLUMNS, "received_at")
    return get_latest_rows(rows.dropna(subset=key), key, ["received_at"], "versions")


def current_fact(purchases: DataFrame, raw_details: DataFrame) -> DataFrame:
    """Build the deduplicated fact by joining each line's latest version to its latest purchase.

    Lines without a parseable id cannot be matched to their corrections, so for those lines only
    exact duplicates of the raw row are dropped.
    """
    details = clean_details(raw_details, keep=["received_at"])
    raw_without_id = raw_details.where(detail_conversions()["detalle_id"].isNull())
    without_id = clean_details(raw_without_id.distinct())
    lines = union_feeds(latest_details(details), without_id).select(
        INVOICE, *FACT_LINE_COLUMNS
    )
    headers = latest_purchases(purchases).select(*FACT_PURCHASE_COLUMNS)
    # Materialize first so that skew detection does not recompute the deduplication.
    return join_lookup(materialize(lines), headers, INVOICE).select(*FACT_COLUMNS)


def clean_changes(changes: DataFrame, as_of: date | str) -> DataFrame:
    """Clean changes into silver purchase rows with the ``CHANGE_ORDER`` and ``deleted`` columns.

    Changes without an invoice are dropped.
    """
    flagged = changes.withColumn("deleted", col("change_type") == DELETE)
    return clean_purchases(flagged, as_of, keep=(*CHANGE_ORDER, "deleted")).dropna(
        subset=[INVOICE]
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per invoice, regardless of arrival order."""
    return get_latest_rows(changes, [INVOICE], CHANGE_ORDER)


def line_totals(details: DataFrame) -> DataFrame:
    """Aggregate line counts and sums per invoice. Spark prunes any unused aggregates."""
    subtotal = col("subtotal")
    return details.groupBy(INVOICE).agg(
        count("*").alias("lines"),
        count_distinct("producto").alias("products"),
        sum_or_zero(col("unidades")).alias("units"),
        sum_money(to_money(subtotal)).alias("amount"),
        count_if(~is_valid_amount(subtotal)).alias("unpriced_lines"),
    )


def invoice_totals(
    purchases: DataFrame, details: DataFrame, through: str = _INVOICE_HEADER[-1]
) -> DataFrame:
    """Return the latest purchase and line totals for each invoice present in both inputs.

    Both sides are reduced to one row per invoice first, so the join has no skewed keys and reuses
    their shuffles. ``through`` is the last purchase column to include.
    """
    header = _INVOICE_HEADER[: _INVOICE_HEADER.index(through) + 1]
    return (
        latest_purchases(purchases, through)
        .select(*header)
        .join(line_totals(details), INVOICE)
    )
