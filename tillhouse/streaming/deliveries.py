"""Sessionize the line item stream into deliveries per retailer and invoice, with bounded state.

The watermark is the maximum event time minus the allowed lateness. A delivery is *open* while a
line at the watermark could still belong to it, and only open deliveries are kept in state between
batches. Spark's built-in watermark would drop late lines. Here they are logged to a side table,
and their batch reloads the closed deliveries of only the affected invoices to extend or merge them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.sessions import FIRST, LAST, merge_spans, build_time_spans
from tillhouse.schema import INVOICE, SOURCE_FILE
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.storage import (
    overwrite_table,
    pin_settings,
    read_table,
    scratch_tables,
)
from tillhouse.streaming.runtime import Streams, build_invoice_range_filter

LATE_LINES = "late_lines"
DELIVERY_COLUMNS = (SOURCE_FILE, INVOICE, FIRST, LAST, "lines", "units")

_GROUP_KEYS = (INVOICE, SOURCE_FILE)
_KEY_COLUMN = "delivery_key"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class DeliverySessions:
    """Groups lines into deliveries, starting a new one after more than ``gap`` of inactivity."""

    streams: Streams
    gap: timedelta = timedelta(hours=6)
    lateness: timedelta = timedelta(days=2)

    def start(self, details: DataFrame) -> StreamingQuery:
        """Start the query on a stream of cleaned lines with ``SOURCE_FILE`` and ``received_at``."""
        if min(self.gap, self.lateness) < timedelta(0):
            raise ValueError("neither the gap nor the lateness may be negative")
        state_path = self.streams.path("delivery_state")
        pin_settings(
            self.streams.spark, state_path, gap=self.gap, lateness=self.lateness
        )
        return self.streams.on_batches(details, "deliveries", self._apply)

    def read(self) -> DataFrame:
        """Read all deliveries, both open and closed."""
        return self._table.read().select(*DELIVERY_COLUMNS)

    def open_after(self, batch_id: int) -> DataFrame:
        """Read the deliveries still open after a batch. Only the last two batches are retained."""
        return read_table(self.streams.spark, self._state("open", batch_id))

    @property
    def _table(self) -> KeyedTable:
        path = self.streams.path("deliveries")
        return KeyedTable(self.streams.spark, path, _KEY_COLUMN, in_key_order=True)

    def _state(self, state_name: str, batch_id: int) -> str:
        """Return a batch's state path.

        Batches alternate between two folders, since a replay needs only the previous batch's state.
        """
        return self.streams.path(f"delivery_state/{state_name}-{batch_id % 2}")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently.

        The final upsert, labeled with the batch ID, commits it. Earlier writes are safe to repeat.
        """
        spark = self.streams.spark
        label = f"batch{batch_id}"
        if self._table.has_version(label):
            return
        max_event_time = None
        if batch_id:
            (max_event_time,) = read_table(
                spark, self._state("clock", batch_id - 1)
            ).first()
        late_lines = batch_df.where(
            col("received_at") < self._watermark(max_event_time)
        )
        self.streams.store_batch(late_lines, LATE_LINES, batch_id)

        with scratch_tables(spark) as materialize:
            aggregates = count("*").alias("lines"), sum_or_zero(col("unidades")).alias(
                "units"
            )
            new_spans = materialize(
                build_time_spans(batch_df, _GROUP_KEYS, self.gap, *aggregates)
            )
            existing_dfs = (
                [
                    self.open_after(batch_id - 1),
                    self._reopened(new_spans, max_event_time),
                ]
                if batch_id
                else []
            )
            merged_df = materialize(self._merge(new_spans, existing_dfs))

            max_time_df = new_spans.agg(
                greatest(F.max(LAST), timestamp_ntz_literal(max_event_time)).alias(
                    "clock"
                )
            )
            max_event_time = overwrite_table(
                max_time_df, self._state("clock", batch_id)
            ).first()[0]
            open_df = merged_df.where(self._is_open(max_event_time)).select(
                _KEY_COLUMN, *DELIVERY_COLUMNS
            )
            overwrite_table(open_df, self._state("open", batch_id))

            changed_df = merged_df.where("changed")
            replaced_keys = changed_df.select(explode("replaces").alias(_KEY_COLUMN))
            self._table.patch(
                changed_df.select(_KEY_COLUMN, *DELIVERY_COLUMNS), replaced_keys, label
            )

    def _merge(self, new_spans: DataFrame, existing_dfs: list[DataFrame]) -> DataFrame:
        """Merge new spans with existing deliveries.

        ``changed`` flags deliveries with new lines, and ``replaces`` lists the keys of the existing
        deliveries merged into each one.
        """
        spans = union_feeds(
            new_spans.withColumn(_KEY_COLUMN, lit(None).cast("string")), *existing_dfs
        )
        aggregates = [F.sum(name).alias(name) for name in ("lines", "units")]
        aggregates.append(bool_or(isnull(_KEY_COLUMN)).alias("changed"))
        aggregates.append(collect_list(_KEY_COLUMN).alias("replaces"))
        key = to_json(struct(*_GROUP_KEYS, FIRST), _MICROSECOND_TIMESTAMP_OPTIONS)
        return merge_spans(spans, _GROUP_KEYS, self.gap, *aggregates).withColumn(
            _KEY_COLUMN, key
        )

    def _reopened(
        self, new_spans: DataFrame, max_event_time: datetime | None
    ) -> DataFrame:
        """Read closed deliveries of groups with late lines. Filter pushdown skips most others."""
        late_spans = new_spans.where(col(FIRST) < self._watermark(max_event_time))
        invoice_filter = (
            lit(False)
            if late_spans.isEmpty()
            else build_invoice_range_filter(late_spans) | isnull(INVOICE)
        )
        closed_df = self._table.read(
            where=invoice_filter & ~self._is_open(max_event_time)
        )
        late_groups = late_spans.select(*_GROUP_KEYS).distinct()
        join_conditions = [
            closed_df[name].eqNullSafe(late_groups[name]) for name in _GROUP_KEYS
        ]
        return closed_df.join(late_groups, join_conditions, "left_semi")

    def _watermark(self, max_event_time: datetime | None) -> Column:
        return timestamp_ntz_literal(max_event_time) - self.lateness

    def _is_open(self, max_event_time: datetime | None) -> Column:
        return col(LAST) + self.gap >= self._watermark(max_event_time)
