"""Sessionization: split each group's time-ordered rows wherever inactivity exceeds a gap.

Rows are first pre-aggregated map-side into tumbling windows one gap wide. The window function that
finds session boundaries then sees at most one row per time window, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

FIRST, LAST = "first_received", "last_received"


def build_time_spans(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    """Aggregate ``received_at`` into ``FIRST`` to ``LAST`` spans too short to cross sessions."""
    time_window = F.window(
        "received_at", f"{max(gap // timedelta(microseconds=1), 1)} microseconds"
    )
    bounds = F.min("received_at").alias(FIRST), F.max("received_at").alias(LAST)
    return df.groupBy(*keys, time_window).agg(*bounds, *aggs).drop("window")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge a group's spans that overlap or are at most ``gap`` apart. Null keys compare equal.

    The result can be merged with further spans, so sessions may be built in any order.
    """
    window = Window.partitionBy(*keys).orderBy(FIRST, LAST)
    session_expiry = (
        F.max(LAST).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    flagged = spans.withColumn("_cut", col(FIRST) > session_expiry)
    sessionized = flagged.withColumn("_session", count_if("_cut").over(window))
    bounds = F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST)
    return sessionized.groupBy(*keys, "_session").agg(*bounds, *aggs).drop("_session")
