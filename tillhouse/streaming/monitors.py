"""Tables maintained from out-of-order streams: order status, rolling totals and alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date, to_json, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import sum_money, sum_or_zero, to_money
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.current import clean_changes, get_latest_changes
from tillhouse.schema import INVOICE
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import checkpoint
from tillhouse.streaming.runtime import BATCH, Streams, build_invoice_range_filter

_STATUS_COLUMNS = (
    INVOICE,
    "estado",
    "fecha_orden",
    "dias_abierto",
    "grupo_dias_abierto",
    "change_id",
    "changed_at",
)


def order_status_table(runner: Streams) -> KeyedTable:
    """Return the table of current status and age for each changed, non-deleted invoice."""
    return KeyedTable(runner.spark, runner.path("order_status"), INVOICE)


def start_order_status(
    runner: Streams, raw_changes: DataFrame, as_of: date | str
) -> StreamingQuery:
    """Maintain ``order_status_table``. Tombstones in state stop stale changes undoing deletes."""
    changes = clean_changes(raw_changes, as_of).select(*_STATUS_COLUMNS, "deleted")

    def write_batch(latest_changes: DataFrame, batch_id: int) -> None:
        # Cache the batch so Spark does not compute it once for upserts and again for deletes.
        latest_changes.persist()
        try:
            upserts = latest_changes.where(~col("deleted")).drop("deleted")
            order_status_table(runner).patch(
                upserts, removed_keys=latest_changes.where("deleted")
            )
        finally:
            latest_changes.unpersist()

    return runner.on_updates(get_latest_changes(changes), "order_status", write_batch)


def category_windows_table(runner: Streams) -> KeyedTable:
    """Return the table of windowed totals, keyed by a JSON string of window start and category."""
    return KeyedTable(runner.spark, runner.path("category_windows"), "window_key")


def start_category_windows(
    runner: Streams,
    details: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Maintain ``category_windows_table``. Late lines update the windows they belong to."""
    lines = details.withColumn("amount", to_money(col("subtotal")))
    totals = lines.groupBy(
        window("received_at", window_duration, slide_duration), "categoria"
    ).agg(
        count("*").alias("lines"),
        sum_or_zero(col("unidades")).alias("units"),
        sum_money(col("amount")).alias("amount"),
    )
    keyed_totals = totals.select(
        to_json(struct("window.start", "categoria")).alias("window_key"),
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "categoria",
        "lines",
        "units",
        "amount",
    )

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        category_windows_table(runner).patch(updated_totals)

    return runner.on_updates(keyed_totals, "category_windows", write_batch)


def orphan_alerts_table(runner: Streams) -> KeyedTable:
    """Return the table of invoices with lines but no purchase by their deadline.

    ``raised`` is true once the deadline has passed.
    """
    return KeyedTable(runner.spark, runner.path("orphan_alerts"), INVOICE)


def start_orphan_alerts(
    runner: Streams,
    purchases: DataFrame,
    details: DataFrame,
    grace_period: timedelta = timedelta(days=14),
) -> StreamingQuery:
    """Maintain ``orphan_alerts_table`` using only event time (``received_at``).

    State is limited to each invoice's first line and first purchase timestamps, plus the maximum
    event time. Line counts come from the stored batches. Each batch re-evaluates the invoices it
    contains and raises alerts for any others that have become overdue.
    """
    arrivals = union_feeds(
        purchases.select(
            INVOICE, "received_at", col("received_at").alias("purchase_at")
        ),
        details.select(INVOICE, "received_at", col("received_at").alias("arrival")),
    )
    first_seen_aggs = [
        F.min(name).alias(name) for name in ("first_line_at", "resolved_at")
    ]
    state_table = KeyedTable(runner.spark, runner.path("orphan_invoices"), INVOICE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(INVOICE, "arrival").agg(
            count("arrival").alias("lines"),
            F.min("purchase_at").alias("resolved_at"),
            F.max("received_at").alias("clock"),
        )
        counts = counts.withColumn("arrival_day", to_date("arrival"))
        counts = runner.store_batch(counts, "orphan_arrivals", batch_id)
        history = union_feeds(
            counts, runner.batches_before(counts, "orphan_arrivals", batch_id)
        )

        event_times = counts.select("clock")
        if batch_id > 0:
            event_times = event_times.union(
                runner.read(f"orphan_clock/{BATCH}={batch_id - 1}")
            )
        max_event_time_df = event_times.agg(F.max("clock").alias("clock"))
        max_event_time = runner.store_batch(
            max_event_time_df, "orphan_clock", batch_id
        ).scalar()

        # Taking the minimum is idempotent, so replaying a batch is safe.
        invoice_times = counts.dropna(subset=[INVOICE]).withColumnRenamed(
            "arrival", "first_line_at"
        )
        if state_table.exists():
            prior_state = state_table.read().where(
                build_invoice_range_filter(invoice_times)
            )
            prior_state = prior_state.join(
                invoice_times.select(INVOICE).distinct(), INVOICE, "left_semi"
            )
            invoice_times = union_feeds(invoice_times, prior_state)
        updated_state = checkpoint(invoice_times.groupBy(INVOICE).agg(*first_seen_aggs))
        state_table.patch(updated_state.sortWithinPartitions(INVOICE))
        upserts = _count_lines_by_deadline(
            _find_orphan_invoices(updated_state, grace_period), history
        )

        alerts = orphan_alerts_table(runner)
        is_overdue = col("deadline") < max_event_time
        if alerts.exists():
            newly_overdue = (
                alerts.read().where(~col("raised") & is_overdue).drop("raised")
            )
            upserts = union_feeds(
                upserts, newly_overdue.join(updated_state, INVOICE, "left_anti")
            )
        alerts.patch(
            upserts.withColumn("raised", is_overdue), removed_keys=updated_state
        )

    return runner.on_batches(arrivals, "orphan_alerts", write_batch)


def _find_orphan_invoices(invoices: DataFrame, grace_period: timedelta) -> DataFrame:
    """Return invoices that have lines but no purchase received by their deadline."""
    resolved_at = col("resolved_at")
    return (
        invoices.dropna(subset=["first_line_at"])
        .withColumn("deadline", col("first_line_at") + grace_period)
        .where(resolved_at.isNull() | (resolved_at > col("deadline")))
        .select(INVOICE, "first_line_at", "deadline", "resolved_at")
    )


def _count_lines_by_deadline(orphans: DataFrame, history: DataFrame) -> DataFrame:
    """Count each invoice's lines up to its deadline, with a date filter for Parquet data skipping."""
    date_bounds = to_date(F.min("first_line_at")), to_date(F.max("deadline"))
    in_date_range = col("arrival_day").between(*orphans.agg(*date_bounds).first())
    counts = history.where(in_date_range).select(INVOICE, "arrival", "lines")
    return (
        join_lookup(counts, orphans, INVOICE)
        .where(col("arrival") <= col("deadline"))
        .groupBy(*orphans.columns)
        .agg(F.sum("lines").alias("lines"))
        .select(INVOICE, "first_line_at", "deadline", "lines", "resolved_at")
    )
