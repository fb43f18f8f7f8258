"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the highest ``order_by`` per key, and optionally the key's count.

    Ties are broken by the remaining columns from left to right, nulls lowest, so the result is
    independent of input order. Using an aggregate instead of a window reduces hot keys map-side
    before the shuffle and supports streaming DataFrames.
    """
    columns = df.columns
    sort_columns = [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]
    counts = [count("*").alias(count_as)] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_winner"), *counts
    )
    return latest_df.select("*", "_winner.*").select(
        *columns, *([count_as] if count_as else [])
    )
