"""Streaming jobs that process all available files in ``data_dir`` and return the output table.

Rerunning a job with the same ``output`` resumes from its checkpoint and processes only new files.
A backlog is processed in micro-batches of at most ``max_files`` files per table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feeds
from tillhouse.schema import BRONZE_PURCHASE_COLUMNS, DEFAULT_AS_OF, LOAD_TIME
from tillhouse.sources.landing import (
    DETAIL_FILES,
    FILE_FEEDS,
    ONLINE_FILES,
    STORE_FILES,
)
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.streaming import layers, monitors
from tillhouse.streaming.deliveries import DeliverySessions
from tillhouse.streaming.runtime import (
    MAX_FILES_PER_TRIGGER,
    Streams,
    read_feed,
    await_queries,
)


@dataclass
class FeedStreams(Feeds):
    """The same views as ``Feeds``, backed by streaming file sources."""

    max_files: int = MAX_FILES_PER_TRIGGER

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.path(name), name, self.max_files)


def _create_stream_runner(spark: SparkSession, output: str | None) -> Streams:
    return Streams(spark, resolve_output_folder(spark, output))


def stream_bronze_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append each new in-store CSV file and online JSON document to bronze exactly once."""
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    store_texts = feeds.texts(STORE_FILES)
    online_texts = feeds.texts(ONLINE_FILES)
    await_queries(*layers.start_bronze_purchases(runner, store_texts, online_texts))
    return runner.read("bronze_purchases").select(*BRONZE_PURCHASE_COLUMNS, LOAD_TIME)


def stream_bronze_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append each new retailer file to bronze exactly once."""
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(*layers.start_bronze_details(runner, feeds.texts(DETAIL_FILES)))
    return runner.read("bronze_details")


def stream_silver_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Clean both purchase feeds and stream them into one silver table."""
    feeds = FeedStreams(spark, data_dir, as_of, max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(
        layers.start_silver_purchases(runner, feeds.raw_purchases, feeds.as_of)
    )
    return runner.read("silver_purchases")


def stream_dedup_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Clean the line item stream and write it to silver, dropping exact duplicates."""
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(layers.start_distinct_details(runner, feeds.raw_details))
    return runner.read("distinct_details")


def stream_gold_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Join the purchase and line item streams into the fact table, regardless of arrival order."""
    feeds = FeedStreams(spark, data_dir, as_of, max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(layers.start_gold_fact(runner, feeds.purchases, feeds.details))
    return runner.read("gold_fact")


def stream_all_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Process each new file through bronze and silver into the gold fact table, exactly once."""
    feeds = FeedStreams(spark, data_dir, as_of, max_files)
    runner = _create_stream_runner(spark, output)
    runner.run_chain(
        layers.start_all_layers(runner, *map(feeds.texts, FILE_FEEDS), feeds.as_of)
    )
    return runner.read("gold_fact")


def stream_orphan_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Raise an alert for each invoice with no matching purchase 14 days after its first line."""
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(monitors.start_orphan_alerts(runner, feeds.purchases, feeds.details))
    return monitors.orphan_alerts_table(runner).read().where("raised").drop("raised")


def stream_category_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Aggregate line items per category over 24-hour windows that slide every six hours."""
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(monitors.start_category_windows(runner, feeds.details))
    return monitors.category_windows_table(runner).read().drop("window_key")


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = "2025-06-30",
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update each changed invoice's status and age from the out-of-order change stream."""
    feeds = FeedStreams(spark, data_dir, as_of, max_files)
    runner = _create_stream_runner(spark, output)
    await_queries(
        monitors.start_order_status(
            runner, feeds.table("purchase_changes"), feeds.as_of
        )
    )
    return monitors.order_status_table(runner).read()


def stream_delivery_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_hours: float = 6.0,
    lateness_hours: float = 48.0,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Sessionize line items into deliveries per retailer and invoice, closing inactive sessions.

    A line more than ``lateness_hours`` behind the maximum event time of earlier batches is still
    counted, and is also written to the ``late_lines`` table.
    """
    feeds = FeedStreams(spark, data_dir, max_files=max_files)
    runner = _create_stream_runner(spark, output)
    durations = timedelta(hours=gap_hours), timedelta(hours=lateness_hours)
    deliveries = DeliverySessions(runner, *durations)
    await_queries(deliveries.start(feeds.details))
    return deliveries.read()
