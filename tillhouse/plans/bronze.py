"""Bronze layer: all raw values as strings, with their channel or source file and load time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, array_sort, col, explode, lit, when

from tillhouse.functions.text import base_name
from tillhouse.operators.frames import (
    add_source_file,
    normalize_headers,
    project_contract,
    rename_columns,
    snake_case_headers,
    stamp_load_time,
    stringify_columns,
    tag_source,
    union_feeds,
)
from tillhouse.schema import (
    BRONZE_PURCHASE_COLUMNS,
    DETAIL_FIELDS,
    IN_STORE,
    LOAD_TIME,
    ONLINE,
    PURCHASE_FIELDS,
    SOURCE_FILE,
)
from tillhouse.sources.landing import OK, ONLINE_FILES, STORE_FILES, LandedFiles
from tillhouse.sources.storage import TableWriter, overwrite_table, scratch_tables

log = logging.getLogger(__name__)

# Extra fields become columns. Those with a reserved or empty name go into this map column.
OTHER_FIELDS = "otros_campos"
_RESERVED_NAMES = ("", "tipo_compra", "file_path", LOAD_TIME, OTHER_FIELDS)
_MAX_LOGGED_REJECTS = 20


def union_purchase_feeds(in_store: DataFrame, online: DataFrame) -> DataFrame:
    """Align both feeds' column names, cast to string, tag the channel and union by name."""
    in_store = rename_columns(normalize_headers(in_store), STORE_FILES.renames)
    online = rename_columns(snake_case_headers(online), ONLINE_FILES.renames)
    typed_columns = ("received_at", OTHER_FIELDS)
    tagged = (
        tag_source(stringify_columns(feed, keep=typed_columns), "tipo_compra", channel)
        for feed, channel in ((in_store, IN_STORE), (online, ONLINE))
    )
    return union_feeds(*tagged)


def bronze_purchases(
    in_store: DataFrame, online: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build bronze purchases from two DataFrames, e.g. from ``tillhouse.sources.readers``."""
    return stamp_load_time(union_purchase_feeds(in_store, online), LOAD_TIME, loaded_at)


def bronze_details(lines: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build bronze details from a CSV file scan, e.g. from ``read_delimited_files``."""
    with_source = normalize_headers(add_source_file(lines, SOURCE_FILE))
    return stamp_load_time(with_source, LOAD_TIME, loaded_at)


def build_bronze_purchases(
    store: LandedFiles,
    online: LandedFiles,
    extra_columns: Sequence[str] = (),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build bronze purchases from the accepted files of both feeds."""
    columns = (*PURCHASE_FIELDS, *extra_columns)
    tagged = (
        tag_source(
            files.records(columns, others_as=OTHER_FIELDS), "tipo_compra", channel
        )
        for files, channel in ((store, IN_STORE), (online, ONLINE))
    )
    with_load_time = stamp_load_time(union_feeds(*tagged), LOAD_TIME, loaded_at)
    return project_contract(
        with_load_time,
        (*BRONZE_PURCHASE_COLUMNS, LOAD_TIME, *extra_columns, OTHER_FIELDS),
    )


def build_bronze_details(
    details: LandedFiles, loaded_at: datetime | None = None
) -> DataFrame:
    """Build bronze details from the files whose header exactly matches the expected one."""
    lines = details.records(DETAIL_FIELDS)
    with_source = lines.select(
        *DETAIL_FIELDS, base_name("file_path").alias(SOURCE_FILE)
    )
    return stamp_load_time(with_source, LOAD_TIME, loaded_at)


def intake_report(*landed_feeds: LandedFiles) -> DataFrame:
    """Return one row per file with its status, missing and extra columns, and bronze row count."""

    def build_feed_report(landed: LandedFiles) -> DataFrame:
        required_columns = lit(list(landed.feed.fields))
        actual_columns = when(col("status") != "empty", col("names"))
        is_accepted = col("status") == OK
        return landed.files.select(
            lit(landed.feed.name).alias("feed"),
            "file_path",
            "status",
            array_sort(array_except(required_columns, actual_columns)).alias(
                "missing_columns"
            ),
            array_sort(array_except(actual_columns, required_columns)).alias(
                "extra_columns"
            ),
            when(is_accepted, col("record_count")).otherwise(0).alias("bronze_rows"),
        )

    return union_feeds(*map(build_feed_report, landed_feeds))


def store_intake_report(path: str, *landed_feeds: LandedFiles) -> DataFrame:
    """Write each file's validation status to ``path`` and log the rejected files."""
    report = overwrite_table(intake_report(*landed_feeds), path)
    rejected = report.where(col("status") != OK).select("file_path", "status")
    files_to_log = rejected.take(_MAX_LOGGED_REJECTS)
    for file in files_to_log:
        log.warning(
            "rejected %s as %s (all verdicts are in %s)",
            file.file_path,
            file.status,
            path,
        )
    if len(files_to_log) == _MAX_LOGGED_REJECTS:
        log.warning("rejected %d files in all", rejected.count())
    return report


def _extra_columns(report: DataFrame) -> list[str]:
    names = report.where(col("status") == OK).select(
        explode("extra_columns").alias("name")
    )
    names = names.where(~col("name").isin(*_RESERVED_NAMES)).distinct()
    return sorted(row.name for row in names.collect())


def store_bronze_purchases(
    store: LandedFiles,
    online: LandedFiles,
    root: str,
    loaded_at: datetime | None = None,
    write: TableWriter = overwrite_table,
) -> DataFrame:
    """Replace ``root/bronze_purchases`` and the verdicts in ``root/purchase_intake``."""
    with scratch_tables(store.whole.sparkSession) as materializer:
        store, online = store.parsed_once(materializer), online.parsed_once(
            materializer
        )
        report = store_intake_report(f"{root}/purchase_intake", store, online)
        purchases = build_bronze_purchases(
            store, online, _extra_columns(report), loaded_at
        )
        return write(purchases, f"{root}/bronze_purchases")


def store_bronze_details(
    details: LandedFiles,
    root: str,
    loaded_at: datetime | None = None,
    write: TableWriter = overwrite_table,
) -> DataFrame:
    """Replace ``root/bronze_details`` and the verdicts in ``root/detail_intake``."""
    store_intake_report(f"{root}/detail_intake", details)
    return write(build_bronze_details(details, loaded_at), f"{root}/bronze_details")
