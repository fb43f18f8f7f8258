"""Maintenance jobs for the tables under ``output``, which are first loaded from ``data_dir``.

Rerun a job with the same ``output`` to resume an interrupted run or to continue incrementally.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import require_date, require_naive_datetime
from tillhouse.functions.text import decode_uri, normalize_code
from tillhouse.incremental.deliveries import DeliveryTracker
from tillhouse.maintenance.compaction import MAX_FILE_ROWS, compact
from tillhouse.maintenance.erasure import ErasableLayers
from tillhouse.schema import DEFAULT_AS_OF, INVOICE
from tillhouse.sources.monthly_table import MAX_REWRITE_BATCH_ROWS, MONTH, MonthlyTable
from tillhouse.sources.storage import resolve_output_folder, overwrite_table, read_table

_DEFAULT_CUTOFF = "2024-06-16"


def compact_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_file_rows: int = MAX_FILE_ROWS,
    until: date | str | None = None,
    max_step_rows: int = MAX_REWRITE_BATCH_ROWS,
) -> DataFrame:
    """Compact the small files that daily loads leave in the details table, clustering by invoice.

    New feed files are loaded first, exactly once, with each data file covering a single day. If
    ``until`` is set, only months that ended before that date are compacted. File counts and sizes
    per month, before and after, are written to ``compaction_report``. Returns the stored line
    items, unchanged, with the path of each row's file in ``data_file``.
    """
    until = None if until is None else require_date(until)
    root = resolve_output_folder(spark, output)
    cluster_key = normalize_code(col(INVOICE))
    table = MonthlyTable(spark, f"{root}/stored_details")
    tracker = DeliveryTracker(
        Feeds(spark, data_dir), ["purchase_details"], f"{root}/stored_details_files"
    )
    stage = partial(
        table.stage_load,
        tracker.new.raw_details,
        tracker.run,
        by_day=True,
        sort_by=[cluster_key],
    )
    tracker.load_once(stage, table.reveal_load)
    report = compact(table, cluster_key, max_file_rows, until, max_step_rows)
    overwrite_table(report, f"{root}/compaction_report")
    stored_details = table.read(data_file="file_path").drop(MONTH)
    return stored_details.withColumn("data_file", decode_uri("data_file"))


def expired_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | date | str = _DEFAULT_CUTOFF,
    as_of: date | str = DEFAULT_AS_OF,
    requests: str | None = None,
    max_step_rows: int = MAX_REWRITE_BATCH_ROWS,
) -> DataFrame:
    """Erase the names and documents of customers inactive since the cutoff from all three layers.

    New feed files are loaded first, so reactivated customers are retained. Each purchase is loaded
    only once, so erased values are never reintroduced. Later runs must use the same ``as_of``.
    ``requests`` optionally points to a Parquet table of additional erasure requests, with columns
    ``cliente_id`` and ``requested_at``. Returns the stored fact table, with all affected rows
    flagged as ``erased``.
    """
    feeds = Feeds(spark, data_dir, as_of)
    cutoff = require_naive_datetime(cutoff)
    layers = ErasableLayers(
        spark, f"{resolve_output_folder(spark, output)}/erasable", max_step_rows
    )
    layers.catch_up(feeds)
    layers.erase(cutoff)
    if requests:
        layers.erase_on_request(read_table(spark, requests))
    return layers.fact()


def erasure_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | date | str = _DEFAULT_CUTOFF,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the stored rows that still contain PII past the retention cutoff, by table and month.

    New feed files are loaded first, as in the erasure job, but no new erasure is started. Use it
    to preview an erasure, or run it on an erasure's ``output`` to verify that no expired PII
    remains in any file, including staged files.
    """
    feeds = Feeds(spark, data_dir, as_of)
    cutoff = require_naive_datetime(cutoff)
    layers = ErasableLayers(spark, f"{resolve_output_folder(spark, output)}/erasable")
    layers.catch_up(feeds)
    return layers.audit(cutoff)
