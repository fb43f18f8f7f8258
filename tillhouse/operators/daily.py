"""Gap filling and running balances for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.numbers import sum_or_zero


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Return a row per group for every day from ``first_day`` to ``last_day``, zero-filling gaps.

    ``daily`` must have at most one row per group and day, with the keys, a ``day`` within the range
    and numeric measures. Each row is exploded to cover the adjacent missing days, which avoids a
    join to a calendar table.
    """
    if first_day > last_day:
        raise ValueError(
            f"the span from {first_day} to {last_day} ends before it starts"
        )
    window = Window.partitionBy(*keys).orderBy("day")
    start = when(lag("day").over(window).isNull(), lit(first_day)).otherwise(col("day"))
    end = coalesce(date_sub(lead("day").over(window), 1), lit(last_day))
    date_ranges = daily.withColumns(
        {"_start": start, "_end": end, "_own_day": col("day")}
    )
    exploded = date_ranges.withColumn("day", explode(sequence("_start", "_end")))
    is_original = col("day") == col("_own_day")
    measures = [name for name in daily.columns if name not in (*keys, "day")]
    return exploded.select(
        *keys,
        "day",
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )


def daily_balance(
    events: DataFrame, keys: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Return the ``added`` and ``removed`` totals and the running ``balance`` per group and day.

    ``events`` has the keys, an event date ``on`` and a signed ``change``. Events before the date
    range count towards the opening balance; later and undated events contribute nothing. The
    balance is a cumulative sum, which avoids a range join.
    """
    event_date, change = col("on"), col("change")
    in_range = event_date.between(first_day, last_day)
    clamped_date = greatest(least(event_date, lit(last_day)), lit(first_day))
    daily = events.groupBy(*keys, clamped_date.alias("day")).agg(
        sum_or_zero(when(in_range & (change > 0), change)).alias("added"),
        sum_or_zero(when(in_range & (change < 0), -change)).alias("removed"),
        sum_or_zero(when(event_date <= last_day, change)).alias("balance"),
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    return fill_missing_days(daily, keys, first_day, last_day).withColumn(
        "balance", F.sum("balance").over(running_window)
    )
