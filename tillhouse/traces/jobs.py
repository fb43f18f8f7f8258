"""Traces over the feed tables in ``data_dir``. Each is named for the function that it applies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count

from tillhouse import schema
from tillhouse.feeds import Feeds
from tillhouse.functions import dates, labels, numbers, text
from tillhouse.operators import frames
from tillhouse.operators.joins import join_header_lines
from tillhouse.plans.gold import fact_rows
from tillhouse.schema import INVOICE
from tillhouse.sources import storage

_RAW_COLUMN = "raw"


def _count_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct ``raw`` value in each column."""
    stacked = frames.stack_columns(df, columns).withColumnRenamed("value", _RAW_COLUMN)
    return _count_by_columns(stacked, "column_name", _RAW_COLUMN)


def _count_by_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def trace_lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw id, status code and quantity as an integer."""
    feeds = Feeds(spark, data_dir)
    value_counts = frames.union_feeds(
        _count_by_value(feeds.raw_purchases, ["venta_id", "estado"]),
        _count_by_value(feeds.raw_details, ["detalle_id", "oferta_id", "unidades"]),
    )
    return value_counts.withColumn("cleaned", numbers.lenient_int(col(_RAW_COLUMN)))


def trace_lenient_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw unit price as a double."""
    value_counts = _count_by_value(
        Feeds(spark, data_dir).raw_details, ["precio_unitario"]
    )
    return value_counts.withColumn("cleaned", numbers.lenient_double(col(_RAW_COLUMN)))


def trace_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw order date."""
    value_counts = _count_by_value(
        Feeds(spark, data_dir).raw_purchases, ["fecha_orden"]
    )
    return value_counts.withColumn(
        "cleaned", dates.parse_date(col(_RAW_COLUMN), schema.ORDER_DATE_FORMAT)
    )


def trace_parse_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw ship and delivery date."""
    purchases = Feeds(spark, data_dir).raw_purchases
    value_counts = _count_by_value(purchases, ["fecha_envio", "fecha_entrega"])
    parsed = dates.parse_date_formats(col(_RAW_COLUMN), schema.LOGISTICS_DATE_FORMATS)
    return value_counts.withColumn("cleaned", parsed)


def trace_trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each distinct seller, department, payment method, category, subcategory and product."""
    feeds = Feeds(spark, data_dir)
    value_counts = frames.union_feeds(
        _count_by_value(
            feeds.raw_purchases, ["vendedor", "departamento", "metodo_pago"]
        ),
        _count_by_value(feeds.raw_details, ["categoria", "subcategoria", "producto"]),
    )
    return value_counts.withColumn("cleaned", text.trim_text(col(_RAW_COLUMN)))


def trace_normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct invoice number (from purchases and lines) and customer segment."""
    feeds = Feeds(spark, data_dir)
    raw_codes = frames.union_feeds(
        frames.stack_columns(feeds.raw_purchases, [INVOICE, "tipo_cliente"]),
        frames.stack_columns(feeds.raw_details, [INVOICE]),
    )
    value_counts = _count_by_columns(
        raw_codes, "column_name", col("value").alias(_RAW_COLUMN)
    )
    return value_counts.withColumn("cleaned", text.normalize_code(col(_RAW_COLUMN)))


def trace_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct given name and surname to title case."""
    value_counts = _count_by_value(
        Feeds(spark, data_dir).raw_purchases, ["nombres", "apellidos"]
    )
    return value_counts.withColumn("cleaned", text.title_case(col(_RAW_COLUMN)))


def trace_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw status code to its label."""
    value_counts = _count_by_value(Feeds(spark, data_dir).raw_purchases, ["estado"])
    code = numbers.lenient_int(col(_RAW_COLUMN))
    label = labels.decode_labels(code, schema.STATUS_LABELS, schema.UNKNOWN_STATUS)
    return value_counts.withColumn("cleaned", label)


def trace_split_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct customer code into a customer id and document number."""
    customer_id, document = text.split_code(col("cliente_code"), "-")
    codes = _count_by_columns(Feeds(spark, data_dir).raw_purchases, "cliente_code")
    return codes.withColumns(
        {"cliente_id": numbers.lenient_int(customer_id), "document": document}
    )


def trace_pad_to_min_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct document number before and after zero-padding."""
    document = text.split_code(col("cliente_code"), "-")[1].alias("document")
    padded = text.pad_to_min_width(col("document"), schema.DOCUMENT_MIN_LENGTH, "0")
    documents = _count_by_columns(Feeds(spark, data_dir).raw_purchases, document)
    return documents.withColumn("padded", padded)


def trace_classify_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct padded document number by document type."""
    document_type = labels.classify_identifier(
        col("num_documento"), schema.DOCUMENT_TYPES
    )
    documents = _count_by_columns(Feeds(spark, data_dir).purchases, "num_documento")
    return documents.withColumn("tipo_documento", document_type)


def trace_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer name for each distinct pair of given names and surnames."""
    name_columns = ("nombres", "apellidos")
    full_name = text.full_name(
        *(text.title_case(col(column)) for column in name_columns)
    )
    names = _count_by_columns(Feeds(spark, data_dir).raw_purchases, *name_columns)
    return names.withColumn("nombre_cliente", full_name)


def trace_days_open(
    spark: SparkSession, data_dir: str, as_of: date | str = schema.DEFAULT_AS_OF
) -> DataFrame:
    """Calculate days open on ``as_of`` for each distinct pair of status and order date."""
    age = dates.days_open(
        col("estado"), col("fecha_orden"), as_of, schema.OPEN_STATUSES
    )
    orders = _count_by_columns(
        Feeds(spark, data_dir).purchases, "estado", "fecha_orden"
    )
    return orders.withColumn("dias_abierto", age)


def trace_bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct order age to its bucket."""
    bucket = labels.bucket_labels(
        col("dias_abierto"), schema.AGE_BOUNDS, schema.AGE_LABELS
    )
    ages = _count_by_columns(Feeds(spark, data_dir).purchases, "dias_abierto")
    return ages.withColumn("grupo_dias_abierto", bucket)


def trace_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the subtotal for each distinct pair of raw quantity and unit price."""
    units = col("unidades")
    price = col("precio_unitario")
    subtotal = numbers.line_amount(
        numbers.lenient_int(units), numbers.lenient_double(price)
    )
    lines = _count_by_columns(Feeds(spark, data_dir).raw_details, units, price)
    return lines.withColumn("subtotal", subtotal)


def trace_read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines exactly as they are stored."""
    return storage.read_table(spark, Feeds(spark, data_dir).path("purchase_details"))


def trace_overwrite_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the in-store feed under ``output``, overwriting any existing copy."""
    path = f"{storage.resolve_output_folder(spark, output)}/store_purchases"
    return storage.overwrite_table(
        Feeds(spark, data_dir).table("store_purchases"), path
    )


def trace_stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the online feed's columns to strings, except ``received_at``."""
    online = Feeds(spark, data_dir).table("online_purchases")
    return frames.stringify_columns(online, keep=["received_at"])


def trace_tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the in-store feed with its sales channel."""
    in_store = Feeds(spark, data_dir).table("store_purchases")
    return frames.tag_source(in_store, "tipo_compra", schema.IN_STORE)


def trace_stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the invoice lines."""
    return frames.stamp_load_time(Feeds(spark, data_dir).raw_details, schema.LOAD_TIME)


def trace_project_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that silver requires from both purchase feeds."""
    purchases = Feeds(spark, data_dir).raw_purchases
    return frames.project_contract(purchases, schema.BRONZE_PURCHASE_COLUMNS)


def trace_union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the in-store purchases and the change log by column name."""
    feeds = Feeds(spark, data_dir)
    return frames.union_feeds(
        feeds.table("store_purchases"), feeds.table("purchase_changes")
    )


def trace_join_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to its purchase header."""
    feeds = Feeds(spark, data_dir)
    headers = feeds.purchases.select(INVOICE, "venta_id", "tipo_compra")
    return join_header_lines(
        headers, feeds.details.select(INVOICE, "detalle_id"), INVOICE
    )


def trace_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed table."""
    feeds = Feeds(spark, data_dir)
    return frames.row_counts({name: feeds.table(name) for name in schema.FEED_SCHEMAS})


def trace_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten fact rows, sorted by all columns with nulls last."""
    feeds = Feeds(spark, data_dir)
    sort_order = [asc_nulls_last(name) for name in schema.FACT_COLUMNS]
    return frames.preview_rows(
        fact_rows(feeds.purchases, feeds.details), order_by=sort_order
    )
