"""Full refresh of bronze, silver and gold from the raw files, in one Spark session."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.functions.dates import require_date
from tillhouse.operators.frames import union_feeds
from tillhouse.plans.bronze import store_bronze_details, store_bronze_purchases
from tillhouse.plans.counting import CountingWriter
from tillhouse.plans.gold import store_gold_fact
from tillhouse.plans.silver import silver_details, silver_purchases
from tillhouse.schema import INVOICE
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import open_folder
from tillhouse.sources.landing import (
    DETAIL_FILES,
    ONLINE_FILES,
    STORE_FILES,
    LandedFiles,
)
from tillhouse.sources.storage import read_table

TABLES = (
    "bronze_purchases",
    "bronze_details",
    "silver_purchases",
    "silver_details",
    "gold_fact",
)


@dataclass(frozen=True)
class RawInputs:
    """The landed files of the three feeds."""

    store: LandedFiles
    online: LandedFiles
    details: LandedFiles

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        store: str | Sequence[str],
        online: str | Sequence[str],
        details: str | Sequence[str],
    ) -> RawInputs:
        """Load each feed from folders, single files or glob patterns."""
        return cls(
            open_folder(spark, store, STORE_FILES),
            open_folder(spark, online, ONLINE_FILES),
            open_folder(spark, details, DETAIL_FILES),
        )


def run_pipeline(
    spark: SparkSession,
    inputs: RawInputs,
    output_root: str,
    as_of: date | str,
    loaded_at: datetime | None = None,
    on_stored: Callable[[str], None] = lambda table_name: None,
    write: CountingWriter | None = None,
) -> DataFrame:
    """Overwrite all ``TABLES`` under ``output_root`` and return the stored fact table.

    Each layer reads the previous layer's stored tables. The first error stops the run and is
    raised; every write is an overwrite, so rerun to recover. ``on_stored`` is called with the name
    of each completed table, for example to report progress to a scheduler. Pass your own
    ``CountingWriter`` as ``write`` to access the row counts.
    """
    as_of, write = require_date(as_of), write or CountingWriter()

    bronze_purchases, bronze_details = run_concurrently(
        spark,
        lambda: store_bronze_purchases(
            inputs.store, inputs.online, output_root, loaded_at, write
        ),
        lambda: store_bronze_details(inputs.details, output_root, loaded_at, write),
    )
    on_stored("bronze_purchases")
    on_stored("bronze_details")

    silver_tables = {
        "silver_purchases": silver_purchases(bronze_purchases, as_of, loaded_at),
        "silver_details": silver_details(bronze_details, loaded_at),
    }
    for name, df in silver_tables.items():
        write(df, f"{output_root}/{name}")
        on_stored(name)

    fact = store_gold_fact(spark, output_root, write, loaded_at)
    on_stored("gold_fact")
    return fact


def count_stored_tables(spark: SparkSession, output_root: str) -> DataFrame:
    """Count the rows and distinct invoices in each of the five stored tables."""
    table_counts = (
        read_table(spark, f"{output_root}/{name}").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(INVOICE).alias("invoices"),
        )
        for name in TABLES
    )
    return union_feeds(*table_counts)


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a recovery drill."""


def run_recovery_drill(
    spark: SparkSession,
    inputs: RawInputs,
    output_root: str,
    as_of: date | str,
    stop_after: str = "silver_purchases",
) -> DataFrame:
    """Simulate a failure after writing ``stop_after``, then rerun and return the table counts."""
    if stop_after not in TABLES:
        raise ValueError(f"stop_after must be one of {TABLES}")

    def inject_failure(table_name: str) -> None:
        if table_name == stop_after:
            raise _SimulatedFailure(table_name)

    try:
        run_pipeline(spark, inputs, output_root, as_of, on_stored=inject_failure)
    except _SimulatedFailure:
        run_pipeline(spark, inputs, output_root, as_of)
    return count_stored_tables(spark, output_root)
