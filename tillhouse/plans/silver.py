"""Silver layer: cast and clean bronze values, without dropping rows or shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse import schema
from tillhouse.functions.dates import (
    days_open,
    parse_date,
    parse_date_formats,
    require_date,
)
from tillhouse.functions.labels import bucket_labels, classify_identifier, decode_labels
from tillhouse.functions.numbers import lenient_double, lenient_int, line_amount
from tillhouse.functions.text import (
    full_name,
    normalize_code,
    pad_to_min_width,
    split_code,
    title_case,
    trim_text,
)
from tillhouse.operators.frames import require_columns, stamp_load_time


def split_customer_code() -> tuple[Column, Column]:
    """Split ``cliente_code`` into the customer id and document number, both as strings."""
    return split_code(col("cliente_code"), "-")


# The rules are cached because building an expression costs a JVM call per node.
@cache
def purchase_conversions() -> dict[str, Column]:
    """Return the conversion for each non-string purchase field. Invalid values become null."""
    return {
        "venta_id": lenient_int(col("venta_id")),
        "estado": lenient_int(col("estado")),
        "cliente_code": lenient_int(split_customer_code()[0]),
        "fecha_orden": parse_date(col("fecha_orden"), schema.ORDER_DATE_FORMAT),
        "fecha_entrega": parse_date_formats(
            col("fecha_entrega"), schema.LOGISTICS_DATE_FORMATS
        ),
        "fecha_envio": parse_date_formats(
            col("fecha_envio"), schema.LOGISTICS_DATE_FORMATS
        ),
    }


@cache
def detail_conversions() -> dict[str, Column]:
    """Return the conversion for each non-string line field. Invalid values become null."""
    return {
        "detalle_id": lenient_int(col("detalle_id")),
        "oferta_id": lenient_int(col("oferta_id")),
        "unidades": lenient_int(col("unidades")),
        "precio_unitario": lenient_double(col("precio_unitario")),
    }


def age_bucket(days: Column) -> Column:
    """Map an age in days to its ``grupo_dias_abierto`` label."""
    return bucket_labels(days, schema.AGE_BOUNDS, schema.AGE_LABELS)


def with_order_age(orders: DataFrame, as_of: date | str) -> DataFrame:
    """Recompute the age columns of cleaned purchases or fact rows for the ``as_of`` date."""
    age = days_open(col("estado"), col("fecha_orden"), as_of, schema.OPEN_STATUSES)
    return orders.withColumns(dict(zip(schema.AGE_COLUMNS, (age, age_bucket(age)))))


@cache
def _purchase_rules(as_of: date) -> tuple[dict[str, Column], ...]:
    """Return the three purchase cleaning steps. Each reads the previous step's columns."""
    typed = purchase_conversions()
    document_number = pad_to_min_width(
        split_customer_code()[1], schema.DOCUMENT_MIN_LENGTH, "0"
    )
    cleaned_cols = {
        "venta_id": typed["venta_id"],
        "factura": normalize_code(col("factura")),
        "fecha_orden": typed["fecha_orden"],
        "fecha_entrega": typed["fecha_entrega"],
        "fecha_envio": typed["fecha_envio"],
        "estado": decode_labels(
            typed["estado"], schema.STATUS_LABELS, schema.UNKNOWN_STATUS
        ),
        "cliente_id": typed["cliente_code"],
        "num_documento": document_number,
        "nombre_cliente": full_name(
            title_case(col("nombres")), title_case(col("apellidos"))
        ),
        "tipo_cliente": normalize_code(col("tipo_cliente")),
        **{
            name: trim_text(col(name))
            for name in ("vendedor", "departamento", "metodo_pago")
        },
    }
    age = days_open(col("estado"), col("fecha_orden"), as_of, schema.OPEN_STATUSES)
    derived_cols = {
        "tipo_documento": classify_identifier(
            col("num_documento"), schema.DOCUMENT_TYPES
        ),
        "dias_abierto": age,
    }
    return (
        cleaned_cols,
        derived_cols,
        {"grupo_dias_abierto": age_bucket(col("dias_abierto"))},
    )


@cache
def _detail_rules() -> tuple[dict[str, Column], ...]:
    cleaned_cols = {
        **detail_conversions(),
        "factura": normalize_code(col("factura")),
        **{
            name: trim_text(col(name))
            for name in ("categoria", "subcategoria", "producto")
        },
    }
    return cleaned_cols, {
        "subtotal": line_amount(col("unidades"), col("precio_unitario"))
    }


def _apply(df: DataFrame, steps: Sequence[dict[str, Column]]) -> DataFrame:
    for columns in steps:
        df = df.withColumns(columns)
    return df


def clean_purchases(
    bronze: DataFrame, as_of: date | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean bronze purchases and return the silver columns followed by those in ``keep``.

    The age of open orders is computed relative to ``as_of``.
    """
    rules = _purchase_rules(require_date(as_of))
    require_columns(bronze, schema.BRONZE_PURCHASE_COLUMNS)
    return _apply(bronze, rules).select(*schema.SILVER_PURCHASE_COLUMNS, *keep)


def clean_details(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean bronze lines and return the silver columns followed by those in ``keep``.

    If ``keep`` includes ``precio_unitario``, it is returned as a double.
    """
    require_columns(bronze, schema.DETAIL_FIELDS)
    return _apply(bronze, _detail_rules()).select(*schema.SILVER_DETAIL_COLUMNS, *keep)


def silver_purchases(
    bronze: DataFrame, as_of: date | str, loaded_at: datetime | None = None
) -> DataFrame:
    """Build the silver purchases table, including the load timestamp."""
    return stamp_load_time(clean_purchases(bronze, as_of), schema.LOAD_TIME, loaded_at)


def silver_details(bronze: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the silver details table, including the load timestamp."""
    return stamp_load_time(clean_details(bronze), schema.LOAD_TIME, loaded_at)
