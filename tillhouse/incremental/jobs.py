"""Incremental jobs that update the tables under ``output`` from the feeds in ``data_dir``.

The first run performs the initial load. Later runs with the same ``output`` apply only new data
and are no-ops if there is none; the merges do not reread feed files processed by earlier runs.
A backlog is split into ``batches`` and processed oldest first, so a failure loses only the batch
in progress.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import require_date
from tillhouse.incremental import backfill
from tillhouse.incremental.deliveries import DeliveryTracker
from tillhouse.incremental.file_ingest import DetailLoader
from tillhouse.incremental.merge import FactStore, PurchaseStore, snapshot_diff
from tillhouse.operators.skipping import cluster_by_key
from tillhouse.schema import DEFAULT_AS_OF, FACT_LINE_COLUMNS, INVOICE
from tillhouse.sources.landing import DETAIL_FILES
from tillhouse.sources.storage import (
    checkpoint,
    resolve_output_folder,
    overwrite_table,
    read_table,
)

_PURCHASE_TABLES = ("store_purchases", "online_purchases")
_DETAILS = "purchase_details"
_CHANGES = "purchase_changes"


def _get_batch_end_times(
    table: DataFrame, timestamp_col: str, batches: int
) -> list[Column]:
    """Split the table's time range evenly and return each batch's end time, or [] if empty."""
    if batches < 1:
        raise ValueError(f"expected at least one batch, got {batches}")
    min_ts, max_ts = table.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return []
    end_times = (
        max_ts - (max_ts - min_ts) * offset / batches
        for offset in reversed(range(batches))
    )
    return [lit(end.isoformat()).cast("timestamp_ntz") for end in end_times]


def _split_change_batches(tracker: DeliveryTracker, batches: int) -> list[DataFrame]:
    """Batch new changes using simple time range filters that allow Parquet predicate pushdown."""
    changes_df = tracker.new.changes
    changed_at = col("changed_at")
    end_times = _get_batch_end_times(tracker.new.table(_CHANGES), "changed_at", batches)
    range_filters = (
        (changed_at > start) & (changed_at <= end)
        for start, end in zip(end_times, end_times[1:])
    )
    return [
        changes_df.where(predicate)
        for predicate in (*(changed_at <= end for end in end_times[:1]), *range_filters)
    ]


def _load_purchase_store(
    feeds: Feeds, output: str | None
) -> tuple[PurchaseStore, DeliveryTracker]:
    """Load newly delivered purchases and return the store and a tracker with pending changes."""
    root = resolve_output_folder(feeds.spark, output)
    store = PurchaseStore(feeds.spark, f"{root}/current_purchases", feeds.as_of)
    tracker = DeliveryTracker(
        feeds, (*_PURCHASE_TABLES, _CHANGES), f"{root}/current_purchases_files"
    )
    if not store.exists():
        store.reset(tracker.new.latest_purchases)
    elif tracker.has(*_PURCHASE_TABLES):
        store.merge_deliveries(tracker.new.latest_purchases)
    return store, tracker


def purchases_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    batches: int = 2,
) -> DataFrame:
    """Merge the change log into the purchase store, seeded with the latest delivered purchases."""
    store, tracker = _load_purchase_store(Feeds(spark, data_dir, as_of), output)
    for batch_df in _split_change_batches(tracker, batches):
        store.merge(batch_df)
    tracker.record()
    return store.read()


def gold_merge_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update the fact table, replacing only the invoices affected by new rows.

    Line items are cleaned once, when first ingested, and stored alongside the fact table.
    """
    root = f"{resolve_output_folder(spark, output)}/current_fact"
    tables = (*_PURCHASE_TABLES, _DETAILS, _CHANGES)
    tracker = DeliveryTracker(Feeds(spark, data_dir, as_of), tables, f"{root}/files")
    store = FactStore(spark, root, as_of)
    new_feeds = tracker.new

    new_lines_df = new_feeds.details.select(INVOICE, *FACT_LINE_COLUMNS).dropna(
        subset=[INVOICE]
    )
    has_new_lines = tracker.run == 0 or not new_lines_df.isEmpty()
    if has_new_lines:
        clustered_df = cluster_by_key(new_lines_df, INVOICE, "detalle_id")
        new_lines_df = overwrite_table(clustered_df, f"{root}/lines/run={tracker.run}")
    all_lines_df = read_table(spark, f"{root}/lines", new_lines_df.schema)

    if not store.exists():
        store.reset(new_feeds.latest_purchases, all_lines_df)
    else:
        if tracker.has(*_PURCHASE_TABLES):
            store.merge_deliveries(new_feeds.latest_purchases, all_lines_df)
        if has_new_lines:
            store.merge_lines(new_lines_df, all_lines_df)
    for batch_df in _split_change_batches(tracker, batches):
        store.merge(batch_df, all_lines_df)
    tracker.record()
    return store.read()


def purchase_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the change log and return a diff of the added, removed and changed invoices."""
    store, tracker = _load_purchase_store(Feeds(spark, data_dir, as_of), output)
    before_df = store.read()
    store.merge(tracker.new.changes)
    tracker.record()
    return snapshot_diff(before_df, store.read())


def gold_month_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str = DEFAULT_AS_OF,
    late_from: date | str = "2025-06-01",
) -> DataFrame:
    """Backfill the fact table's monthly partitions affected by late-arriving rows.

    The first run builds the fact table from rows received before ``late_from`` and treats the rest
    as late. Later runs treat all rows in new files as late, regardless of when they were received.
    """
    feeds = Feeds(spark, data_dir, as_of)
    root = resolve_output_folder(spark, output)
    fact = backfill.MonthlyFact(spark, f"{root}/gold_fact_by_month")
    tracker = DeliveryTracker(
        feeds, (*_PURCHASE_TABLES, _DETAILS), f"{root}/gold_fact_by_month_files"
    )
    is_on_time = coalesce(to_date("received_at") < require_date(late_from), lit(False))
    if not fact.exists():
        fact.reset(feeds.purchases.where(is_on_time), feeds.details.where(is_on_time))
    counts_before_df = checkpoint(fact.rows_by_month())
    if tracker.has(*_PURCHASE_TABLES, _DETAILS):
        late_dfs = tracker.new.purchases, tracker.new.details
        if tracker.run == 0:
            late_dfs = tuple(df.where(~is_on_time) for df in late_dfs)
        fact.backfill(feeds.purchases, feeds.details, *late_dfs)
    tracker.record()
    return backfill.backfill_report(counts_before_df, fact.rows_by_month())


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load new detail files into bronze, skipping duplicate content, and return the manifest."""
    files_df = Feeds(spark, data_dir).texts(DETAIL_FILES)
    loader = DetailLoader(spark, f"{resolve_output_folder(spark, output)}/detail_loads")
    for end in _get_batch_end_times(files_df, "received_at", batches)[:-1]:
        loader.load(files_df.where(col("received_at") <= end))
    loader.load(files_df)
    return loader.manifest().drop("digest")
