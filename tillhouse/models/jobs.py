"""Jobs that fit a model to the feed tables in ``data_dir`` and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import require_date
from tillhouse.models import (
    categories,
    forecast,
    orders,
    recommendations,
    segments,
    suspicious,
)
from tillhouse.reports.customers import customer_value
from tillhouse.schema import DEFAULT_AS_OF, DEFAULT_FIRST_DAY

DEFAULT_CUTOFF = date(2025, 3, 1)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a cancellation model on earlier orders and score the orders from ``cutoff`` on."""
    return orders.cancellation_risk(
        Feeds(spark, data_dir).latest_purchases, require_date(cutoff)
    )


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a delivery time model on earlier orders and score the orders from ``cutoff`` on."""
    return orders.delivery_days(
        Feeds(spark, data_dir).latest_purchases, require_date(cutoff)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    feeds = Feeds(spark, data_dir, as_of)
    customers = customer_value(feeds.invoices(through="cliente_id"), feeds.as_of)
    return segments.customer_segments(customers)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend to each customer ten products that they had not bought before ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    return recommendations.recommend_products(
        feeds.purchases, feeds.details, require_date(cutoff)
    )


def new_product_categories(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2025-01-01"
) -> DataFrame:
    """Predict the category of the products first seen from ``cutoff`` on, using their names."""
    return categories.predict_categories(
        Feeds(spark, data_dir).details, require_date(cutoff)
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = DEFAULT_FIRST_DAY,
    history_end: date | str = "2025-05-04",
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily units per category and return them alongside actual demand."""
    feeds = Feeds(spark, data_dir)
    history_range = require_date(first_day), require_date(history_end)
    return forecast.forecast_demand(
        feeds.purchases, feeds.details, *history_range, days_ahead
    )


def suspicious_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score invoices for anomalies in amount, units, offers, payment method and seller."""
    feeds = Feeds(spark, data_dir)
    return suspicious.score_suspicious_invoices(feeds.latest_purchases, feeds.details)
