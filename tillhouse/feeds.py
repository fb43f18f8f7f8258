"""Raw and cleaned views of the feed tables in a data directory, used as input by every job.

The directory contains one Parquet file or directory per table, named ``<table>.parquet``:

- ``store_purchases``, ``online_purchases``, ``purchase_details``: records parsed into columns;
- ``purchase_changes``: the purchase change log;
- ``store_files``, ``online_files``, ``detail_files``: raw landed file contents, one file per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import require_date
from tillhouse.functions.text import base_name
from tillhouse.plans import current
from tillhouse.plans.bronze import union_purchase_feeds
from tillhouse.plans.refresh import RawInputs
from tillhouse.plans.silver import clean_details, clean_purchases
from tillhouse.schema import DEFAULT_AS_OF, SOURCE_FILE
from tillhouse.sources.landing import (
    FILE_FEEDS,
    FileFeed,
    LandedFiles,
    parse_file_texts,
)
from tillhouse.sources.storage import read_table


@dataclass
class Feeds:
    """Lazy views of the tables in ``data_dir``. Open order age is computed relative to ``as_of``."""

    spark: SparkSession
    data_dir: str
    as_of: date | str = DEFAULT_AS_OF

    def __post_init__(self) -> None:
        self.as_of = require_date(self.as_of)

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw feed table."""
        return read_table(self.spark, self.path(name))

    def texts(self, feed: FileFeed) -> DataFrame:
        """Read the unparsed contents of a feed's landed files."""
        return self.table(f"{feed.name}_files")

    def landed(self, feed: FileFeed) -> LandedFiles:
        """Read and parse a feed's landed files."""
        return parse_file_texts(self.texts(feed), feed)

    @cached_property
    def raw_inputs(self) -> RawInputs:
        """Parsed landed files for all three feeds."""
        return RawInputs(*map(self.landed, FILE_FEEDS))

    @cached_property
    def raw_purchases(self) -> DataFrame:
        """The union of both purchase feeds as raw strings, tagged with ``tipo_compra``."""
        return union_purchase_feeds(
            self.table("store_purchases"), self.table("online_purchases")
        )

    @cached_property
    def raw_details(self) -> DataFrame:
        """Invoice lines as raw strings."""
        return self.table("purchase_details")

    @cached_property
    def purchases(self) -> DataFrame:
        """Cleaned purchases with ``received_at``."""
        return clean_purchases(self.raw_purchases, self.as_of, keep=["received_at"])

    @cached_property
    def details(self) -> DataFrame:
        """Cleaned invoice lines with unit price, retailer source file name and ``received_at``."""
        with_source = self.raw_details.withColumn(SOURCE_FILE, base_name("file_path"))
        return clean_details(
            with_source, keep=["precio_unitario", SOURCE_FILE, "received_at"]
        )

    @cached_property
    def changes(self) -> DataFrame:
        """The cleaned change log."""
        return current.clean_changes(self.table("purchase_changes"), self.as_of)

    @cached_property
    def latest_purchases(self) -> DataFrame:
        """The latest purchase record for each invoice."""
        return current.latest_purchases(self.purchases)

    def invoices(self, through: str = "metodo_pago") -> DataFrame:
        """Return each invoice's latest purchase (columns up to ``through``) and line totals."""
        return current.invoice_totals(self.purchases, self.details, through)
