"""Data quality jobs for the feed tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import require_date
from tillhouse.operators.frames import stringify_columns, union_feeds
from tillhouse.plans.bronze import intake_report
from tillhouse.plans.current import latest_purchases
from tillhouse.plans.silver import detail_conversions, purchase_conversions
from tillhouse.quality import (
    anomalies,
    files,
    profiles,
    quarantine,
    reconciliation,
    repairs,
)
from tillhouse.schema import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DETAIL_FIELDS, INVOICE
from tillhouse.sources.landing import (
    DETAIL_FILES,
    FILE_FEEDS,
    ONLINE_FILES,
    STORE_FILES,
)
from tillhouse.sources.storage import resolve_output_folder


def file_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw headers and their normalized names, to spot variants that would split a column."""
    return files.header_names(*map(Feeds(spark, data_dir).landed, FILE_FEEDS))


def file_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, missing columns and row count of each landed file."""
    return intake_report(*map(Feeds(spark, data_dir).landed, FILE_FEEDS))


def ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines that are silently padded or truncated on load."""
    feeds = Feeds(spark, data_dir)
    return union_feeds(
        *(
            files.find_ragged_lines(feeds.texts(feed), feed)
            for feed in (STORE_FILES, DETAIL_FILES)
        )
    )


def online_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of the online feed's documents."""
    return files.profile_json_schema(Feeds(spark, data_dir).texts(ONLINE_FILES))


def drifted_detail_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines from detail files that were rejected for schema drift."""
    return files.recover_drifted_details(Feeds(spark, data_dir).landed(DETAIL_FILES))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate files resent under a new path, whose rows a refresh loads twice."""
    feeds = Feeds(spark, data_dir)
    return files.find_duplicate_files((feed, feeds.texts(feed)) for feed in FILE_FEEDS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in each raw string column."""
    feeds = Feeds(spark, data_dir)
    table_names = ("store_purchases", "online_purchases", "purchase_details")
    return profiles.profile_columns({name: feeds.table(name) for name in table_names})


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that silver conversions silently set to null, per feed and column."""
    feeds = Feeds(spark, data_dir)
    conversions = {
        "store_purchases": purchase_conversions(),
        "online_purchases": purchase_conversions(),
        "purchase_details": detail_conversions(),
    }
    losses = (
        profiles.count_conversion_losses(
            name, stringify_columns(feeds.table(name)), rules
        )
        for name, rules in conversions.items()
    )
    return union_feeds(*losses)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's date formats and how many values of each format silver parses."""
    return profiles.profile_date_formats(Feeds(spark, data_dir).raw_purchases)


def customer_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit customer document numbers to assess the reliability of the derived document types."""
    return profiles.audit_document_numbers(Feeds(spark, data_dir).raw_purchases)


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys: invoices and products with at least 0.5% of all lines."""
    return profiles.find_heavy_hitters(Feeds(spark, data_dir).details)


def purchases_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write valid and quarantined purchases separately; return the latter with all failed rules."""
    root = resolve_output_folder(spark, output)
    split = quarantine.split_purchases(Feeds(spark, data_dir).raw_purchases, as_of)
    stored = split.store(f"{root}/valid_purchases", f"{root}/quarantined_purchases")
    report_columns = ("tipo_compra", "venta_id", INVOICE, "raw.received_at", "reasons")
    return stored.quarantined.select(*report_columns)


def details_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined lines separately; return the latter with their raw values."""
    root = resolve_output_folder(spark, output)
    split = quarantine.split_details(Feeds(spark, data_dir).raw_details)
    stored = split.store(f"{root}/valid_details", f"{root}/quarantined_details")
    return stored.quarantined.select("file_path", *DETAIL_FIELDS, "reasons")


def unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices that the fact join drops."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.find_unmatched_invoices(feeds.purchases, feeds.details)


def invoice_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases to lines that the fact join drops only because of a malformed invoice key."""
    feeds = Feeds(spark, data_dir)
    return repairs.invoice_key_repairs(feeds.purchases, feeds.details)


def line_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices and units that silver cannot parse due to decimal commas, currency or text."""
    return repairs.repaired_lines(Feeds(spark, data_dir).raw_details)


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices whose lines fan out in the fact join, with the cause."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.duplicate_invoices(feeds.purchases, feeds.details)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each retailer's amounts between silver and gold."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.reconcile_amounts(feeds.purchases, feeds.details)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of invoice numbers that are missing from both purchase feeds."""
    return reconciliation.find_invoice_number_gaps(Feeds(spark, data_dir).purchases)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how early or late lines arrive relative to their purchase, to tune the load delay."""
    feeds = Feeds(spark, data_dir)
    return reconciliation.late_arrivals(feeds.purchases, feeds.details)


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = DEFAULT_FIRST_DAY,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag days when a channel's order volume drops sharply or spikes."""
    feeds = Feeds(spark, data_dir, as_of)
    return anomalies.detect_volume_anomalies(
        feeds.purchases, require_date(first_day), feeds.as_of
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from the product's median, such as those missing a decimal point."""
    return anomalies.find_price_outliers(Feeds(spark, data_dir).details)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% invoice sample for manual audit, stratified by channel and status."""
    invoices = latest_purchases(Feeds(spark, data_dir).purchases, through="estado")
    return anomalies.draw_audit_sample(invoices)
