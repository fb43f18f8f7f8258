"""Sales reports by time, category, channel, seller and product. Sales exclude cancelled orders."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import MONEY_TYPE, sum_money, sum_or_zero, to_money
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.daily import fill_missing_days
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import MEDIAN, OrderedGroups
from tillhouse.plans.current import latest_purchases
from tillhouse.plans.gold import exclude_cancelled, weighted_fact
from tillhouse.schema import CANCELLED, INVOICE
from tillhouse.sources.storage import materialize

# Upper bounds of classes A and B, as cumulative percentages of total sales.
_ABC_THRESHOLDS = {"A": 80, "B": 95}
_QUANTILES = {"p50": MEDIAN, "p90": Fraction(9, 10), "p99": Fraction(99, 100)}


def _monthly_sales(purchases: DataFrame) -> DataFrame:
    return exclude_cancelled(purchases).withColumn("month", month_start("fecha_orden"))


def _total_amount() -> Column:
    return sum_money(col("amount")).alias("amount")


def category_rollup(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Roll up sales from month, category and subcategory (``level`` 3) to the grand total (0).

    The rollup runs on totals pre-aggregated at the finest grain. Each invoice is counted only in
    its first subcategory within each group, which makes distinct invoice counts additive.
    """
    group_cols = ("month", "categoria", "subcategoria")
    sales = weighted_fact(_monthly_sales(purchases), details, ["month"], group_cols[1:])
    sums = (
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("units").alias("units"),
        _total_amount(),
    )
    invoice_subtotals = sales.groupBy(INVOICE, *group_cols).agg(*sums)

    # Each window partition is bounded by the report's row count, regardless of invoice size.
    window = Window.partitionBy(INVOICE).orderBy(*group_cols)
    start_level = when(row_number().over(window) == 1, 0)
    for level, name in enumerate(group_cols, 1):
        start_level = start_level.when(
            ~lag(name).over(window).eqNullSafe(col(name)), level
        )
    counts = {
        f"invoices_{n}": count_if(col("opens") <= n) for n in range(len(group_cols) + 1)
    }
    base_totals = invoice_subtotals.withColumn("opens", start_level).groupBy(
        *group_cols
    )
    base_totals = base_totals.agg(
        *sums, *(count.alias(name) for name, count in counts.items())
    )

    totals = base_totals.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        array(*map(F.sum, counts)).alias("by_level"),
        *sums,
    )
    invoice_count = get("by_level", "level").alias("invoices")
    return totals.select(
        "level", *group_cols, invoice_count, "fact_rows", "units", "amount"
    )


def channel_payment_cube(invoices: DataFrame) -> DataFrame:
    """Cube invoices, cancellations, sales and customers by channel, segment and payment method.

    ``rolled_up`` is the grouping ID, with one bit per aggregated dimension: 4, 2 and 1 in order.
    """
    dims = ("tipo_compra", "tipo_cliente", "metodo_pago")
    is_cancelled = col("estado") == CANCELLED
    # Pre-aggregate by customer because the cube expands each input row into eight.
    customer_totals = invoices.groupBy(*dims, "cliente_id").agg(
        F.count("*").alias("invoices"),
        count_if(is_cancelled).alias("cancelled"),
        sum_money(when(~is_cancelled, col("amount"))).alias("amount"),
    )
    totals = customer_totals.cube(*dims).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("invoices").alias("invoices"),
        F.sum("cancelled").alias("cancelled"),
        _total_amount(),
        count_distinct("cliente_id").alias("customers"),
    )
    rate = (col("cancelled") / col("invoices")).alias("cancel_rate")
    return totals.select(
        "rolled_up", *dims, "invoices", "cancelled", rate, "amount", "customers"
    )


def top_products(purchases: DataFrame, details: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by sales amount for each month and category."""
    sales = weighted_fact(
        _monthly_sales(purchases).dropna(subset=["month"]),
        details.dropna(subset=["categoria", "producto"]),
        ["month"],
        ["categoria", "producto"],
    )
    rank_window = Window.partitionBy("month", "categoria").orderBy(
        desc("amount"), "producto"
    )
    return (
        sales.groupBy("month", "categoria", "producto")
        .agg(F.sum("units").alias("units"), _total_amount())
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= n)
        .select("month", "categoria", "position", "producto", "units", "amount")
    )


def seller_ranking(invoices: DataFrame) -> DataFrame:
    """Return each seller's monthly sales, department rank and share, and month-on-month change."""
    partition_cols = ["month", "departamento"]
    group_cols = [*partition_cols, "vendedor"]
    sellers = materialize(
        _monthly_sales(invoices)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("invoices"), _total_amount())
    )
    seller_window = Window.partitionBy("departamento", "vendedor").orderBy("month")
    sold_last_month = lag("month").over(seller_window) == add_months("month", -1)
    change = when(sold_last_month, col("amount") - lag("amount").over(seller_window))
    ranked = join_lookup(
        sellers,
        _rank_within_peers(sellers, partition_cols),
        [*partition_cols, "amount"],
    )
    return ranked.select(
        *sellers.columns,
        "seller_rank",
        "share",
        change.cast(MONEY_TYPE).alias("amount_change"),
    )


def _rank_within_peers(sellers: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Compute each amount's rank and share within a group of any size. Ties share a rank."""
    amount, tie_count = col("amount"), col("tied")
    by_amount = sellers.groupBy(*partition_cols, "amount").agg(
        F.count("*").alias("tied"), F.sum(amount).alias("sold")
    )
    ranked = (
        OrderedGroups.of(
            by_amount.withColumn("descending", -amount), partition_cols, ["descending"]
        )
        .running_total(tie_count, "reached")
        .running_total(col("sold"), "so_far", total_as="total")
    )
    return ranked.rows.select(
        *partition_cols,
        amount,
        (col("reached") - tie_count + 1).cast("int").alias("seller_rank"),
        try_divide(amount.cast("double"), col("total").cast("double")).alias("share"),
    )


def daily_trend(
    purchases: DataFrame, details: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily sales by category, with rolling 7-day and YTD totals and a 52-week lag."""
    orders = exclude_cancelled(purchases).withColumnRenamed("fecha_orden", "day")
    sales = weighted_fact(
        orders.where(col("day").between(first_day, last_day)),
        details.dropna(subset=["categoria"]),
        ["day"],
        ["categoria"],
    )
    daily_sales = sales.groupBy("categoria", "day").agg(_total_amount())
    category_window = Window.partitionBy("categoria").orderBy("day")
    ytd_window = Window.partitionBy("categoria", year("day")).orderBy("day")
    return fill_missing_days(
        daily_sales, ["categoria"], first_day, last_day
    ).withColumns(
        {
            "amount_7d": F.sum("amount").over(category_window.rowsBetween(-6, 0)),
            "amount_ytd": F.sum("amount").over(ytd_window),
            "amount_prior_year": lag("amount", 52 * 7).over(category_window),
        }
    )


def product_abc(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Classify products with positive sales as A, B or C by the sales share ranked above them."""
    lines = details.dropna(subset=["producto"])
    sales = weighted_fact(exclude_cancelled(purchases), lines, [], ["producto"])
    amount, running_total, total = map(col, ("amount", "so_far", "total"))
    products = sales.groupBy("producto").agg(_total_amount()).where(amount > 0)
    ranked = (
        OrderedGroups.of(
            products.withColumn("descending", -amount), [], ["descending", "producto"]
        )
        .numbered("position")
        .running_total(amount, "so_far", total_as="total")
    )
    prior_total = running_total - amount
    rules = [
        (name, prior_total * 100 < total * limit)
        for name, limit in _ABC_THRESHOLDS.items()
    ]
    return ranked.rows.select(
        "producto",
        "position",
        "amount",
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        first_matching_label(rules, default="C").alias("abc_class"),
    )


def product_returns(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Summarize units sold and returned for products with returns (lines with negative units).

    Invoices whose latest purchase record is cancelled are excluded from both counts.
    """
    units = col("unidades").cast("long")
    amount = to_money(col("subtotal"))
    cancelled = latest_purchases(purchases, "estado").where(col("estado") == CANCELLED)
    lines = details.select(INVOICE, "producto", "unidades", "subtotal")
    return (
        join_lookup(lines, materialize(cancelled.select(INVOICE)), INVOICE, "left_anti")
        .where(is_non_empty(col("producto")))
        .groupBy("producto")
        .agg(
            sum_or_zero(when(units > 0, units)).alias("sold_units"),
            sum_or_zero(when(units < 0, -units)).alias("returned_units"),
            count_if(units < 0).alias("return_lines"),
            sum_money(when(units < 0, -amount)).alias("refunds"),
        )
        .where(col("return_lines") > 0)
        .withColumn("return_rate", try_divide("returned_units", "sold_units"))
    )


def invoice_quantiles(invoices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of invoice amounts with a relative rank error of 1 / ``accuracy``.

    The sketch stores doubles, which can lose cent precision on very large amounts. Each estimate is
    therefore mapped to the smallest exact amount in its group whose double value is not below it.
    """
    group_cols = ["tipo_compra", "departamento"]
    sales = materialize(
        exclude_cancelled(invoices).select(struct(*group_cols).alias("group"), "amount")
    )
    amount_double = col("amount").cast("double")
    sketch = percentile_approx(
        amount_double, [float(q) for q in _QUANTILES.values()], accuracy
    )
    estimates = materialize(sales.groupBy("group").agg(sketch.alias("estimates")))
    quantile_exprs = (
        F.min(when(amount_double >= col("estimates")[index], col("amount"))).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    grouped = join_lookup(sales, estimates, "group").groupBy("group")
    return grouped.agg(F.count("*").alias("invoices"), *quantile_exprs).select(
        "group.*", "invoices", *_QUANTILES
    )
