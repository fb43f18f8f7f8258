"""Volume anomalies, price outliers and invoice samples for manual review."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import is_positive
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.daily import fill_missing_days
from tillhouse.operators.frames import values_to_df, union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import MEDIAN, exact_quantiles
from tillhouse.schema import IN_STORE, INVOICE, ONLINE
from tillhouse.sources.storage import materialize

_BASELINE_LAG_DAYS = (7, 14, 21, 28)
_MIN_BASELINE = 5
_MIN_PRICED_LINES = 5
_OUTLIER_FACTOR = 4


def detect_volume_anomalies(
    purchases: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Flag days when a channel's order count is under half or over twice its baseline.

    The baseline is the median for the same weekday over the previous four weeks, so the report
    starts four weeks after ``first_day``.
    """
    orders = purchases.where(col("fecha_orden").between(first_day, last_day)).select(
        "tipo_compra", col("fecha_orden").alias("day"), lit(1).alias("purchases")
    )
    channels = values_to_df(purchases.sparkSession, "tipo_compra", [IN_STORE, ONLINE])
    daily_counts = (
        union_feeds(orders, channels.withColumn("day", lit(first_day)))
        .groupBy("tipo_compra", "day")
        .agg(F.count("purchases").alias("purchases"))
    )
    channel_window = Window.partitionBy("tipo_compra").orderBy("day")
    lagged_counts = (
        lag("purchases", days).over(channel_window) for days in _BASELINE_LAG_DAYS
    )
    sorted_counts = sort_array(array(*lagged_counts))
    count = col("purchases")
    baseline = col("baseline")
    flag_rules = [
        ("normal", baseline < _MIN_BASELINE),
        ("low", count < baseline / 2),
        ("high", count > baseline * 2),
    ]
    return (
        fill_missing_days(daily_counts, ["tipo_compra"], first_day, last_day)
        .withColumn("baseline", (sorted_counts[1] + sorted_counts[2]) / 2)
        .where(col("day") >= first_day + timedelta(max(_BASELINE_LAG_DAYS)))
        .withColumn("flag", first_matching_label(flag_rules, default="normal"))
    )


def median_prices(details: DataFrame) -> DataFrame:
    """Return the exact ``median_price`` of each product with enough priced lines."""
    priced = details.where(
        is_non_empty(col("producto")) & is_positive(col("precio_unitario"))
    )
    medians = exact_quantiles(
        priced, ["producto"], "precio_unitario", {"median_price": MEDIAN}
    )
    return materialize(medians.where(col("n") >= _MIN_PRICED_LINES).drop("n"))


def mark_price_outliers(details: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns`` plus the product, price, median price and ``is_outlier`` for each line."""
    lines = details.select(*columns, "producto", "precio_unitario")
    price = col("precio_unitario")
    median = col("median_price")
    is_out_of_range = (price > median * _OUTLIER_FACTOR) | (
        price < median / _OUTLIER_FACTOR
    )
    return join_lookup(lines, median_prices(details), "producto", "left").withColumn(
        "is_outlier",
        median.isNotNull() & price.isNotNull() & is_positive(price) & is_out_of_range,
    )


def find_price_outliers(details: DataFrame) -> DataFrame:
    """Return lines priced over four times or under a quarter of their product's median."""
    outliers = mark_price_outliers(details, ["detalle_id", INVOICE]).where("is_outlier")
    price = col("precio_unitario")
    median = col("median_price")
    ratio = (price / median).alias("ratio")
    return outliers.select("detalle_id", INVOICE, "producto", price, median, ratio)


def draw_audit_sample(
    invoices: DataFrame, one_in: int = 50, seed: int = 42
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the n invoices in each channel and status stratum.

    Invoices are ranked by a seeded hash, so the sample is independent of row order and
    partitioning. They are counted per narrow hash range, and only the lowest ranges are sorted.
    """
    stratum = struct("tipo_compra", "estado").alias("stratum")
    key_hash = xxhash64(lit(seed), INVOICE)
    range_keys = ["stratum", "range"]
    hashed = invoices.select(
        INVOICE, stratum, "fecha_orden", shiftright(key_hash, 48).alias("range")
    )
    hashed = materialize(hashed)

    stratum_window = Window.partitionBy("stratum")
    count_exprs = {
        "ahead": F.sum("count").over(stratum_window.orderBy("range")) - col("count"),
        "stratum_size": F.sum("count").over(stratum_window),
    }
    range_counts = hashed.groupBy(*range_keys).count().withColumns(count_exprs)
    sample_ranges = materialize(
        range_counts.where(col("ahead") * one_in < col("stratum_size"))
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*range_keys).orderBy(key_hash, INVOICE)
    )
    return (
        join_lookup(hashed, sample_ranges, range_keys)
        .withColumn("place", rank)
        .where((col("place") - 1) * one_in < col("stratum_size"))
        .select(INVOICE, "stratum.*", "fecha_orden", "stratum_size")
    )
