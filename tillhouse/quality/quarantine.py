"""Split a feed into valid silver rows and quarantined raw rows with their rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct

from tillhouse.functions.dates import require_date
from tillhouse.functions.labels import all_matching_labels
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.frames import evaluate_once, stamp_load_time
from tillhouse.plans.silver import clean_details, clean_purchases
from tillhouse.schema import (
    INVOICE,
    LOAD_TIME,
    SILVER_DETAIL_COLUMNS,
    SILVER_PURCHASE_COLUMNS,
    UNKNOWN_STATUS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import overwrite_table


@dataclass(frozen=True)
class QuarantineSplit:
    """Valid and quarantined rows. Every input row is in exactly one of the two tables."""

    valid: DataFrame
    quarantined: DataFrame

    def store(self, valid_path: str, quarantine_path: str) -> QuarantineSplit:
        """Overwrite both tables and return the stored DataFrames."""
        stored = run_concurrently(
            self.valid.sparkSession,
            lambda: overwrite_table(stamp_load_time(self.valid, LOAD_TIME), valid_path),
            lambda: overwrite_table(self.quarantined, quarantine_path),
        )
        return QuarantineSplit(*stored)


def _split_by_violations(
    cleaned: DataFrame, violations: Mapping[str, Column]
) -> QuarantineSplit:
    checked = evaluate_once(cleaned, reasons=all_matching_labels(violations))
    return QuarantineSplit(
        checked.where(size("reasons") == 0), checked.where(size("reasons") > 0)
    )


def _with_raw(df: DataFrame) -> DataFrame:
    return df.withColumn("raw", struct("*"))


def split_purchases(raw_purchases: DataFrame, as_of: date | str) -> QuarantineSplit:
    """Quarantine purchases that fail validation, keeping their original fields in ``raw``."""
    order_date, ship_date, delivery_date = map(
        col, ("fecha_orden", "fecha_envio", "fecha_entrega")
    )
    violations = {
        "bad_sale_id": col("venta_id").isNull(),
        "no_invoice": ~is_non_empty(col(INVOICE)),
        "bad_order_date": order_date.isNull(),
        "future_order": order_date > require_date(as_of),
        "unknown_status": col("estado") == UNKNOWN_STATUS,
        "bad_customer": col("cliente_id").isNull(),
        "unknown_document": col("tipo_documento").isNull(),
        "shipped_before_order": ship_date < order_date,
        "delivered_before_shipped": delivery_date < ship_date,
    }
    split = _split_by_violations(
        clean_purchases(_with_raw(raw_purchases), as_of, keep=["raw"]), violations
    )
    return QuarantineSplit(
        split.valid.select(*SILVER_PURCHASE_COLUMNS),
        split.quarantined.select("tipo_compra", "venta_id", INVOICE, "reasons", "raw"),
    )


def split_details(raw_details: DataFrame) -> QuarantineSplit:
    """Quarantine invalid lines with their raw values so that the retailer can correct them."""
    price = col("precio_unitario")
    violations = {
        "bad_line_id": col("detalle_id").isNull(),
        "no_invoice": ~is_non_empty(col(INVOICE)),
        "no_product": ~is_non_empty(col("producto")),
        "bad_units": col("unidades").isNull(),
        "bad_price": price.isNull() | (price < 0) | (price >= float("inf")),
        "bad_offer": col("raw.oferta_id").isNotNull() & col("oferta_id").isNull(),
    }
    split = _split_by_violations(
        clean_details(_with_raw(raw_details), keep=["precio_unitario", "raw"]),
        violations,
    )
    return QuarantineSplit(
        split.valid.select(*SILVER_DETAIL_COLUMNS),
        split.quarantined.select("raw.*", "reasons"),
    )
