"""Report jobs that read the feed tables in ``data_dir``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tillhouse.feeds import Feeds
from tillhouse.functions.dates import require_date
from tillhouse.reports import baskets, customers, orders, prices, sales
from tillhouse.schema import DEFAULT_AS_OF, DEFAULT_FIRST_DAY
from tillhouse.sources.storage import resolve_output_folder, overwrite_table


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by month, category and subcategory, with subtotals and a grand total."""
    feeds = Feeds(spark, data_dir)
    return sales.category_rollup(feeds.purchases, feeds.details)


def channel_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales and cancellation rates by channel, segment and payment method."""
    return sales.channel_payment_cube(Feeds(spark, data_dir).invoices())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five best-selling products of each category in each month."""
    feeds = Feeds(spark, data_dir)
    return sales.top_products(feeds.purchases, feeds.details)


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sellers of each department by their monthly sales."""
    return sales.seller_ranking(Feeds(spark, data_dir).invoices(through="departamento"))


def daily_sales_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = DEFAULT_FIRST_DAY,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Report daily sales per category with trailing-week, year-to-date and prior-year figures."""
    feeds = Feeds(spark, data_dir, as_of)
    return sales.daily_trend(
        feeds.purchases, feeds.details, require_date(first_day), feeds.as_of
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    feeds = Feeds(spark, data_dir)
    return sales.product_abc(feeds.purchases, feeds.details)


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned units, refunds and units sold for each product."""
    feeds = Feeds(spark, data_dir)
    return sales.product_returns(feeds.purchases, feeds.details)


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice amounts per channel and department."""
    return sales.invoice_quantiles(
        Feeds(spark, data_dir).invoices(through="departamento")
    )


def order_age_by_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = DEFAULT_AS_OF,
    days_ahead: int = 14,
) -> DataFrame:
    """Project backlog aging from ``as_of`` onward, assuming no orders close."""
    feeds = Feeds(spark, data_dir, as_of)
    end_date = feeds.as_of + timedelta(days_ahead)
    return orders.backlog_by_as_of(feeds.purchases, feeds.as_of, end_date)


def open_order_aging(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Report open orders and their total amount by department, status and age."""
    feeds = Feeds(spark, data_dir, as_of)
    return orders.open_order_aging(feeds.purchases, feeds.details)


def status_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate purchases by department and channel, with one column per status."""
    return orders.status_crosstab(Feeds(spark, data_dir).purchases)


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from order to shipment and to delivery per department and channel."""
    return orders.delivery_lead_times(Feeds(spark, data_dir).purchases)


def orders_in_transit(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = DEFAULT_FIRST_DAY,
    as_of: date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Count each department's shipped but undelivered orders at the end of every day."""
    feeds = Feeds(spark, data_dir, as_of)
    return orders.orders_in_transit(
        feeds.purchases, require_date(first_day), feeds.as_of
    )


def daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Count the invoices in each status at the end of every day in the change log."""
    changes = Feeds(spark, data_dir).changes
    day = to_date("changed_at")
    start, end = changes.agg(F.min(day), F.max(day)).first()
    start = require_date(first_day or start or last_day or DEFAULT_FIRST_DAY)
    return orders.daily_status_counts(
        changes, start, require_date(last_day or end or start)
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    return orders.status_transitions(Feeds(spark, data_dir).changes)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    feeds = Feeds(spark, data_dir, as_of)
    return customers.rfm_scores(feeds.invoices(through="cliente_id"), feeds.as_of)


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly retention rates for each cohort of new customers."""
    feeds = Feeds(spark, data_dir, as_of)
    return customers.cohort_retention(feeds.purchases, feeds.as_of)


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quarter's customers who buy only in store, only online or in both channels."""
    return customers.channel_overlap(Feeds(spark, data_dir).purchases)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per month and channel and estimate distinct buyers from them."""
    sketches = customers.buyer_sketches(Feeds(spark, data_dir).purchases)
    stored = overwrite_table(
        sketches, f"{resolve_output_folder(spark, output)}/buyer_sketches"
    )
    return customers.distinct_buyers(stored)


def offer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's prices and units with the same products' sales without an offer."""
    return prices.offer_performance(Feeds(spark, data_dir).details)


def retailer_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median regular prices across retailers for each product and month."""
    return prices.retailer_prices(Feeds(spark, data_dir).details)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that accounts for changes in product mix."""
    return prices.price_index(Feeds(spark, data_dir).details)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products bought on the same invoice, with confidence and lift."""
    return baskets.basket_pairs(Feeds(spark, data_dir).details)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of two to four products that are often bought together."""
    return baskets.frequent_itemsets(Feeds(spark, data_dir).details)
