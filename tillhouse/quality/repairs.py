"""Repairs for malformed but unambiguous values that the pipeline would otherwise drop.

The pipeline layers never infer values. These jobs propose corrections and show the data they would
recover, so that a team can send them upstream or apply them before the silver layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_replace, size

from tillhouse.functions.labels import all_matching_labels
from tillhouse.functions.text import base_name
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.current import line_totals
from tillhouse.plans.silver import clean_details
from tillhouse.schema import INVOICE, NUMBERED_INVOICE, SOURCE_FILE
from tillhouse.sources.storage import materialize

# Maps each rule name to (field, regex pattern, replacement). A comma followed by three digits may
# be a thousands separator, so it is left unchanged.
VALUE_REPAIR_RULES = {
    "decimal_comma": ("precio_unitario", r"\A\s*(\d+),(\d\d?)\s*\z", "$1.$2"),
    "currency_sign": (
        "precio_unitario",
        r"\A\s*(?:\$|S/\.?)\s*(\d+(?:\.\d+)?)\s*\z",
        "$1",
    ),
    "unit_word": (
        "unidades",
        r"(?i)\A\s*(-?\d+)\s*(?:und|unid|unidad|unidades)\.?\s*\z",
        "$1",
    ),
}


def repair_values(raw_details: DataFrame) -> DataFrame:
    """Apply ``VALUE_REPAIR_RULES`` to raw lines and list the matching rules in ``repairs``."""
    rule_matches = {
        name: col(field).rlike(pattern)
        for name, (field, pattern, _) in VALUE_REPAIR_RULES.items()
    }
    repaired: dict[str, Column] = {}
    for field, pattern, replacement in VALUE_REPAIR_RULES.values():
        repaired[field] = regexp_replace(
            repaired.get(field, col(field)), pattern, replacement
        )
    return raw_details.withColumns(
        {**repaired, "repairs": all_matching_labels(rule_matches)}
    )


def repaired_lines(raw_details: DataFrame) -> DataFrame:
    """Return the repaired lines with their original values and recalculated subtotals."""
    raw_columns = {
        SOURCE_FILE: base_name("file_path"),
        "raw_unidades": col("unidades"),
        "raw_precio_unitario": col("precio_unitario"),
    }
    repaired = repair_values(raw_details.withColumns(raw_columns)).where(
        size("repairs") > 0
    )
    cleaned = clean_details(repaired, keep=[*raw_columns, "repairs", "precio_unitario"])
    return cleaned.select(
        INVOICE,
        "detalle_id",
        *raw_columns,
        "repairs",
        "unidades",
        "precio_unitario",
        "subtotal",
    )


def invoice_key_repairs(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Match invoices of orphan lines to the unique purchase invoice with the same normalized key.

    Normalization keeps only letters and digits, which handles tabs, non-breaking spaces and missing
    dashes. Two well-formed numbers, such as ``F1-11`` and ``F11-1``, are different invoices and
    never match.
    """
    normalized_key = nullif(
        regexp_replace(INVOICE, r"[^\p{L}\p{N}]", ""), lit("")
    ).alias("bare")
    invoices = purchases.select(INVOICE).distinct()
    orphans = materialize(
        line_totals(details)
        .join(invoices, INVOICE, "left_anti")
        .select(col(INVOICE).alias("line_factura"), "lines", "amount", normalized_key)
    )
    unambiguous_keys = (
        purchases.groupBy(normalized_key)
        .agg(F.min(INVOICE).alias("purchase_factura"), F.max(INVOICE).alias("other"))
        .where(col("purchase_factura") == col("other"))
        .drop("other")
    )
    line_key = col("line_factura")
    purchase_key = col("purchase_factura")
    return (
        join_lookup(orphans, unambiguous_keys, "bare")
        .where(
            ~line_key.rlike(NUMBERED_INVOICE) | ~purchase_key.rlike(NUMBERED_INVOICE)
        )
        .select(line_key, purchase_key, "lines", "amount")
    )
