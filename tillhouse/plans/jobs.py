"""Jobs that build the layers and dimensions from the feed tables in ``data_dir``.

Jobs that write tables put them under ``output``, which defaults to a new folder in the cluster's
checkpoint directory, and return the written data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feeds
from tillhouse.plans import (
    bronze,
    current,
    dimensions,
    gold,
    lineage,
    nested,
    refresh,
    silver,
)
from tillhouse.plans.counting import CountingWriter
from tillhouse.schema import BRONZE_PURCHASE_COLUMNS, DEFAULT_AS_OF, INVOICE, LOAD_TIME
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import DETAIL_FILES, ONLINE_FILES, STORE_FILES
from tillhouse.sources.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def bronze_purchases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the in-store CSV files and online JSON documents into one table of raw strings."""
    feeds = Feeds(spark, data_dir)
    purchases = bronze.store_bronze_purchases(
        feeds.landed(STORE_FILES),
        feeds.landed(ONLINE_FILES),
        resolve_output_folder(spark, output),
    )
    return purchases.select(*BRONZE_PURCHASE_COLUMNS, LOAD_TIME)


def bronze_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the retailers' line files as one table of raw strings, with each row's source file."""
    files = Feeds(spark, data_dir).landed(DETAIL_FILES)
    return bronze.store_bronze_details(files, resolve_output_folder(spark, output))


def online_nested_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the online documents' nested coupons and pickup points into two typed tables."""
    texts = Feeds(spark, data_dir).texts(ONLINE_FILES)
    return nested.store_nested_fields(texts, resolve_output_folder(spark, output))


def feed_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the all-string store feed and the typed online feed by name, keeping every column."""
    return Feeds(spark, data_dir).raw_purchases


def silver_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Cast and clean both purchase feeds, and compute the age of open orders."""
    cleaned = silver.silver_purchases(Feeds(spark, data_dir).raw_purchases, as_of)
    return overwrite_table(
        cleaned, f"{resolve_output_folder(spark, output)}/silver_purchases"
    )


def silver_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast and clean the invoice lines, and compute their subtotals."""
    cleaned = silver.silver_details(Feeds(spark, data_dir).raw_details)
    return overwrite_table(
        cleaned, f"{resolve_output_folder(spark, output)}/silver_details"
    )


def gold_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write both silver tables and join them into the purchase fact table."""
    feeds = Feeds(spark, data_dir, as_of)
    root = resolve_output_folder(spark, output)
    purchases = silver.silver_purchases(feeds.raw_purchases, as_of)
    write = CountingWriter()
    run_concurrently(
        spark,
        lambda: write(purchases, f"{root}/silver_purchases"),
        lambda: write(
            silver.silver_details(feeds.raw_details), f"{root}/silver_details"
        ),
    )
    return gold.store_gold_fact(spark, root, write)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild bronze, silver and gold from the landed files."""
    inputs = Feeds(spark, data_dir).raw_inputs
    return refresh.run_pipeline(
        spark, inputs, resolve_output_folder(spark, output), as_of
    )


def full_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Simulate a failure midway through a refresh, rerun it, and return the five tables' counts."""
    inputs = Feeds(spark, data_dir).raw_inputs
    return refresh.run_recovery_drill(
        spark, inputs, resolve_output_folder(spark, output), as_of
    )


def fact_row_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace every fact row to the source files and records of its purchase and line."""
    path = f"{resolve_output_folder(spark, output)}/fact_lineage"
    return lineage.store_fact_lineage(Feeds(spark, data_dir).raw_inputs, path)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of the fact join."""
    feeds = Feeds(spark, data_dir)
    return gold.layer_row_counts(feeds.purchases, feeds.details)


def fact_preview(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Return up to ten arbitrary fact rows with untruncated values."""
    feeds = Feeds(spark, data_dir, as_of)
    return gold.fact_preview(feeds.purchases, feeds.details)


def latest_purchases(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate repeated and re-sent purchases to the latest row per invoice."""
    return Feeds(spark, data_dir, as_of).latest_purchases


def latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected lines to the latest row per invoice and line id."""
    return current.latest_details(Feeds(spark, data_dir).details)


def deduplicated_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a fact table built from deduplicated purchases and lines."""
    feeds = Feeds(spark, data_dir, as_of)
    fact = current.current_fact(feeds.purchases, feeds.raw_details)
    return overwrite_table(
        fact, f"{resolve_output_folder(spark, output)}/deduplicated_fact"
    )


def invoice_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invoice's latest purchase with its line count, units and amount."""
    invoices = Feeds(spark, data_dir).invoices()
    return overwrite_table(
        invoices, f"{resolve_output_folder(spark, output)}/invoice_totals"
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, tracking segment and department changes."""
    customers = dimensions.customer_dimension(Feeds(spark, data_dir).purchases)
    return overwrite_table(
        customers, f"{resolve_output_folder(spark, output)}/customer_dimension"
    )


def invoice_customer_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each invoice to the customer version in effect on its order date."""
    customers = customer_dimension(spark, data_dir, output)
    invoices = current.latest_purchases(
        Feeds(spark, data_dir).purchases, through="cliente_id"
    )
    orders = materialize(invoices.select(INVOICE, "cliente_id", "fecha_orden"))
    return dimensions.with_customer_version(orders, customers)


def product_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product dimension, using each product's most frequent category."""
    products = dimensions.product_dimension(Feeds(spark, data_dir).details)
    return overwrite_table(
        products, f"{resolve_output_folder(spark, output)}/product_dimension"
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change log into validity periods for point-in-time invoice status lookups."""
    return dimensions.order_status_history(Feeds(spark, data_dir).changes)
