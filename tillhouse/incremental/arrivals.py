"""Watermark-based detection of new rows, with a check that the source is append-only.

Each load saves a fingerprint of its input (``stock``): the maximum ``received_at`` as a watermark,
the row count and a checksum that sums the row hashes. Rows after the watermark are new. If the
remaining rows still match the count and checksum, the table has only been appended to. An updated,
deleted or backdated row causes a mismatch, so the next load can run a full refresh instead of
missing the change. Computing the fingerprint takes one scan and shuffles no input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.names import column_named
from tillhouse.operators.frames import project_contract, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sieves import apply_bloom_filter
from tillhouse.session import is_broadcastable
from tillhouse.sources.storage import Materializer

_ARRIVAL_COLUMN = "received_at"


@dataclass(frozen=True)
class Arrivals:
    """A table's ``rows`` and its state relative to the previous load.

    ``stock`` is the fingerprint to save for the next load, ``only_grew`` is true if the changes
    were append-only, and ``since`` is the previous watermark.
    """

    rows: DataFrame
    stock: dict
    only_grew: bool
    since: str | None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], previous_state: dict | None
    ) -> Arrivals:
        """Fingerprint the given columns and compare the result with ``previous_state``, if any.

        Rows are never treated as new if ``received_at`` is null or the column is missing.
        """
        if _ARRIVAL_COLUMN not in df.columns:
            df = df.withColumn(_ARRIVAL_COLUMN, timestamp_ntz_literal(None))
        rows = project_contract(df, (*columns, _ARRIVAL_COLUMN))
        watermark = previous_state and previous_state["until"]
        values = [column_named(name) for name in columns]
        # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
        row_hash = xxhash64(*values, *(value.isNull() for value in values)).cast(
            "decimal(20,0)"
        )
        hashed = rows.select(
            _ARRIVAL_COLUMN,
            row_hash.alias("digest"),
            (~_arrived_after(watermark)).alias("is_old"),
        )
        next_watermark, *metrics = hashed.agg(
            F.max(_ARRIVAL_COLUMN).cast("timestamp_ntz").cast("string"),
            count("*"),
            F.sum("digest"),
            count_if("is_old"),
            F.sum(when(col("is_old"), col("digest"))),
        ).first()
        row_count, checksum, *old_row_metrics = (int(metric or 0) for metric in metrics)
        is_append_only = previous_state is not None and old_row_metrics == [
            previous_state["rows"],
            previous_state["digest"],
        ]
        return cls(
            rows,
            {"until": next_watermark, "rows": row_count, "digest": checksum},
            is_append_only,
            watermark,
        )

    def all_as_new(self, flag_column: str) -> DataFrame:
        """Return all rows with ``flag_column`` set to true."""
        return self.rows.drop(_ARRIVAL_COLUMN).withColumn(flag_column, lit(True))

    def to_meet(
        self, other: Arrivals, join_key: str, flag_column: str, store: Materializer
    ) -> DataFrame:
        """Return the new rows, plus old rows whose join key matches a new row in ``other``.

        These are all the rows needed from this side for an incremental join of the two tables.
        ``flag_column`` is true for the new rows.
        """
        new_keys = store(
            other.rows.where(_arrived_after(other.since)).select(join_key).distinct()
        )
        rows = self.rows.withColumn(flag_column, _arrived_after(self.since)).drop(
            _ARRIVAL_COLUMN
        )
        old_rows = rows.where(~col(flag_column))
        candidates = (
            old_rows
            if is_broadcastable(new_keys)
            else apply_bloom_filter(old_rows, new_keys, join_key)
        )
        matched_rows = join_lookup(candidates, new_keys, join_key, "left_semi")
        return store(union_feeds(rows.where(flag_column), matched_rows))


def _arrived_after(watermark: str | None) -> Column:
    received_at = col(_ARRIVAL_COLUMN).cast("timestamp_ntz")
    if watermark is None:
        return received_at.isNotNull()
    return received_at.isNotNull() & (
        received_at > lit(watermark).cast("timestamp_ntz")
    )
