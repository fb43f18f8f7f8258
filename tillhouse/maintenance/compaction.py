"""Compact a table's small files into fewer large files, clustered by key range.

A monthly partition is *compact* if no file exceeds the row limit, files are at least half full on
average, and key ranges overlap only at their boundaries. A key lookup with ``FileRangeIndex`` then
opens one file per month, unless the key spans several files.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, lag

from tillhouse.functions.dates import require_date
from tillhouse.functions.labels import lookup_literal
from tillhouse.maintenance.file_ranges import FileRangeIndex
from tillhouse.operators.frames import create_local_df, union_feeds
from tillhouse.sources.monthly_table import (
    MAX_REWRITE_BATCH_ROWS,
    MONTH,
    MonthlyTable,
    batch_months,
)

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 1_000_000

_REPORT_SCHEMA = (
    f"{MONTH} string, compacted boolean, "
    "files_before long, bytes_before long, files_after long, bytes_after long"
)


def compact(
    table: MonthlyTable,
    key: Column,
    max_file_rows: int = MAX_FILE_ROWS,
    until: date | str | None = None,
    max_step_rows: int = MAX_REWRITE_BATCH_ROWS,
) -> DataFrame:
    """Rewrite the months that need compaction and report file counts and sizes per month.

    Rows are shuffled once, in batches of whole months with up to ``max_step_rows`` rows. Completed
    batches are kept if a run is interrupted. With ``until``, only months that ended before that
    date are compacted, so a daily run does not keep rewriting the current month. Months whose files
    are unchanged since an earlier run are not scanned. Only per-month statistics are collected to
    the driver.
    """
    cutoff_month = None if until is None else require_date(until).isoformat()[:7]
    if max_file_rows < 1:
        raise ValueError(f"a file must hold at least one row, not {max_file_rows}")
    table.recover()
    index = FileRangeIndex(table, key)
    stats_before = _collect_month_stats(index.refresh(), max_file_rows)
    row_counts = {
        month: stats.rows
        for month, stats in stats_before.items()
        if stats.is_untidy and (cutoff_month is None or month < cutoff_month)
    }
    for months in batch_months(row_counts, max_step_rows):
        df = table.read(_file="file_name", _place="row_index")
        repartitioned = _repartition_by_key_range(
            df, key, {month: row_counts[month] for month in months}, max_file_rows
        )
        repartitioned = repartitioned.drop("_file", "_place")
        table.rewrite(months, repartitioned, sort_by=[key], max_file_rows=max_file_rows)

    stats_after = (
        _collect_month_stats(index.refresh(), max_file_rows)
        if row_counts
        else stats_before
    )
    report = []
    for month in sorted(stats_before):
        metrics = (
            stats_before[month].files,
            stats_before[month].bytes,
            stats_after[month].files,
            stats_after[month].bytes,
        )
        log.info("%s had %d files of %d bytes, and has %d of %d", month, *metrics)
        report.append((month, month in row_counts, *metrics))
    return create_local_df(table.spark, report, _REPORT_SCHEMA)


def _collect_month_stats(files: DataFrame, max_file_rows: int) -> dict[str, Row]:
    """Collect each month's ``files``, ``bytes``, ``rows`` and ``is_untidy`` (needs compaction)."""
    key_window = Window.partitionBy(MONTH).orderBy("low", "high")
    files = files.withColumn("overlaps", col("low") < lag("high").over(key_window))
    needs_compaction = (
        bool_or("overlaps")
        | (F.max("rows") > max_file_rows)
        | (F.count("*") > ceil(2 * F.sum("rows") / max_file_rows))
    )
    stats = files.groupBy(MONTH).agg(
        F.count("*"), F.sum("length"), F.sum("rows"), needs_compaction
    )
    stats = stats.toDF(MONTH, "files", "bytes", "rows", "is_untidy")
    return {row[MONTH]: row for row in stats.collect()}


def _repartition_by_key_range(
    df: DataFrame, key: Column, row_counts: Mapping[str, int], max_file_rows: int
) -> DataFrame:
    """Repartition to about one file per partition: a small month or a key range of a large month.

    Only the last file of each task can be partly filled, so files are at least half full on average
    even if the sampled ranges are skewed. The source file and row index act as tiebreakers, so a
    hot key is split even if its rows are identical.
    """
    partition_counts = {
        month: math.ceil(row_count / max_file_rows)
        for month, row_count in row_counts.items()
    }
    dfs = [
        df.where(col(MONTH) == month).repartitionByRange(count, key, "_file", "_place")
        for month, count in partition_counts.items()
        if count > 1
    ]
    if small_months := [
        month for month, count in partition_counts.items() if count == 1
    ]:
        # Use explicit partition ids: hashing would give some tasks several months and others none.
        partition_id = lookup_literal(
            col(MONTH), {month: i for i, month in enumerate(small_months)}
        )
        dfs.append(
            df.where(col(MONTH).isin(small_months)).repartitionById(
                len(small_months), partition_id
            )
        )
    return union_feeds(*dfs)
