"""Streaming bronze, silver and gold layers, using the same cleaning rules as the batch layers."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import stamp_load_time, union_feeds
from tillhouse.plans.bronze import (
    intake_report,
    build_bronze_details,
    build_bronze_purchases,
)
from tillhouse.plans.gold import fact_rows
from tillhouse.plans.silver import clean_details, silver_details, silver_purchases
from tillhouse.schema import (
    BRONZE_SCHEMAS,
    FACT_LINE_COLUMNS,
    FACT_PURCHASE_COLUMNS,
    INVOICE,
    LOAD_TIME,
)
from tillhouse.sources.landing import (
    DETAIL_FILES,
    OK,
    ONLINE_FILES,
    STORE_FILES,
    LandedFiles,
    parse_file_texts,
)
from tillhouse.streaming.runtime import Streams, build_invoice_range_filter


def _get_rejected_files(*landed_files: LandedFiles) -> DataFrame:
    return intake_report(*landed_files).where(col("status") != OK).drop("bronze_rows")


def start_bronze_purchases(
    runner: Streams, store_texts: DataFrame, online_texts: DataFrame
) -> list[StreamingQuery]:
    """Append new files' rows to ``bronze_purchases``, and bad files to ``rejected_purchase_files``.

    A stream's schema is fixed, so fields outside the declared schema go to ``otros_campos``.
    """
    landed_files = parse_file_texts(store_texts, STORE_FILES), parse_file_texts(
        online_texts, ONLINE_FILES
    )
    return [
        runner.append(build_bronze_purchases(*landed_files), "bronze_purchases"),
        runner.append(_get_rejected_files(*landed_files), "rejected_purchase_files"),
    ]


def start_bronze_details(
    runner: Streams, detail_texts: DataFrame
) -> list[StreamingQuery]:
    """Append new files' rows to ``bronze_details``, and bad files to ``rejected_detail_files``."""
    landed_files = parse_file_texts(detail_texts, DETAIL_FILES)
    return [
        runner.append(build_bronze_details(landed_files), "bronze_details"),
        runner.append(_get_rejected_files(landed_files), "rejected_detail_files"),
    ]


def start_silver_purchases(
    runner: Streams, bronze_purchases: DataFrame, as_of: date | str
) -> StreamingQuery:
    """Clean a stream of raw purchases and append them to ``silver_purchases``."""
    return runner.append(silver_purchases(bronze_purchases, as_of), "silver_purchases")


def start_distinct_details(runner: Streams, raw_details: DataFrame) -> StreamingQuery:
    """Deduplicate raw lines across batches, clean them and write them to ``distinct_details``.

    Each batch is deduplicated (map-side first, to reduce the shuffle), stored in
    ``delivered_lines`` and anti-joined against earlier batches. Duplicates have the same
    ``received_at``, so Parquet can skip history outside the batch's date range.
    """
    received_on = col("received_on")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = batch_df.distinct().withColumn(
            "received_on", to_date("received_at")
        )
        lines = runner.store_batch(deduplicated, "delivered_lines", batch_id)
        if batch_id > 0:
            min_date, max_date = lines.agg(
                F.min(received_on), F.max(received_on)
            ).first()
            history = runner.batches_before(lines, "delivered_lines", batch_id)
            history = history.where(received_on.between(min_date, max_date))
            join_condition = [
                lines[name].eqNullSafe(history[name]) for name in batch_df.columns
            ]
            lines = lines.join(history, join_condition, "left_anti")
        cleaned = clean_details(lines, keep=["received_at"])
        runner.store_batch(cleaned, "distinct_details", batch_id)

    return runner.on_batches(raw_details, "distinct_details", write_batch)


def start_gold_fact(
    runner: Streams, purchases: DataFrame, details: DataFrame
) -> StreamingQuery:
    """Join purchases to lines, appending each match to ``gold_fact`` once both sides have arrived.

    Either side can be arbitrarily late, so every row is retained in ``fact_arrivals``. Each batch
    joins new lines to new and historical purchases, and new purchases to historical lines. These
    are batch joins, so they can split whichever invoice keys are skewed at the time. Arrivals are
    sorted by invoice, so a batch reads only the history that overlaps its invoice ranges.
    """
    is_purchase = col("is_purchase")
    arrivals = union_feeds(
        purchases.select(*FACT_PURCHASE_COLUMNS, lit(True).alias("is_purchase")),
        details.select(INVOICE, *FACT_LINE_COLUMNS, lit(False).alias("is_purchase")),
    ).dropna(subset=[INVOICE])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sorted_batch = batch_df.sortWithinPartitions("is_purchase", INVOICE)
        stored_batch = runner.store_batch(sorted_batch, "fact_arrivals", batch_id)
        new_purchases = stored_batch.where(is_purchase)
        new_lines = stored_batch.where(~is_purchase)
        if batch_id == 0:
            facts = fact_rows(new_purchases, new_lines)
        else:
            history = runner.batches_before(stored_batch, "fact_arrivals", batch_id)
            old_purchases = history.where(
                is_purchase & build_invoice_range_filter(new_lines)
            )
            old_lines = history.where(
                ~is_purchase & build_invoice_range_filter(new_purchases)
            )
            facts = union_feeds(
                fact_rows(union_feeds(new_purchases, old_purchases), new_lines),
                fact_rows(new_purchases, old_lines),
            )
        runner.store_batch(stamp_load_time(facts, LOAD_TIME), "gold_fact", batch_id)

    return runner.on_batches(arrivals, "gold_fact", write_batch)


def start_all_layers(
    runner: Streams,
    store_texts: DataFrame,
    online_texts: DataFrame,
    detail_texts: DataFrame,
    as_of: date | str,
) -> Iterator[list[StreamingQuery]]:
    """Start and yield the bronze, silver and gold stages for ``Streams.run_chain``.

    Each layer streams from the previous layer's tables and has its own checkpoint. A file is
    therefore parsed for rows only once, and a failed layer recovers without rerunning upstream.
    """
    yield [
        *start_bronze_purchases(runner, store_texts, online_texts),
        *start_bronze_details(runner, detail_texts),
    ]
    bronze = {
        table: runner.follow(table, schema) for table, schema in BRONZE_SCHEMAS.items()
    }
    silver = {
        "silver_purchases": silver_purchases(bronze["bronze_purchases"], as_of),
        "silver_details": silver_details(bronze["bronze_details"]),
    }
    yield [runner.append(df, table) for table, df in silver.items()]
    purchases, details = (
        runner.follow(table, df.schema) for table, df in silver.items()
    )
    yield [start_gold_fact(runner, purchases, details)]
