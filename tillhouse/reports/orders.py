"""Order reports: backlog aging, statuses and delivery lead times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tillhouse.functions.dates import require_date
from tillhouse.functions.names import spaced_name
from tillhouse.functions.numbers import discrete_percentile, sum_money, sum_or_zero
from tillhouse.operators.daily import daily_balance
from tillhouse.plans.current import line_totals
from tillhouse.plans.dimensions import status_log, filter_status_transitions
from tillhouse.plans.silver import age_bucket
from tillhouse.schema import (
    DELIVERED,
    INVOICE,
    OPEN_STATUSES,
    SCHEDULED,
    STATUS_LABELS,
    UNKNOWN_STATUS,
)


def _filter_open_orders(purchases: DataFrame) -> DataFrame:
    return purchases.where(col("estado").isin(*OPEN_STATUSES))


def backlog_by_as_of(
    purchases: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Project daily open order counts per age bucket, assuming no orders close."""
    start = require_date(start)
    end = require_date(end)
    if start > end:
        raise ValueError(f"the span from {start} to {end} ends before it starts")
    per_order_date = (
        _filter_open_orders(purchases).groupBy("fecha_orden").count().dropna()
    )
    return (
        per_order_date.withColumn("as_of", explode(sequence(lit(start), lit(end))))
        .withColumn("days", datediff("as_of", "fecha_orden"))
        .groupBy("as_of", age_bucket(col("days")).alias("grupo_dias_abierto"))
        .agg(
            F.sum("count").alias("purchases"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )


def open_order_aging(purchases: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate fact rows, units and amounts of open orders by department, status and age bucket.

    Both sides are pre-aggregated by invoice before the join to avoid building the fact table.
    """
    group_columns = ("departamento", "estado", "grupo_dias_abierto")
    orders = (
        _filter_open_orders(purchases)
        .groupBy(INVOICE, *group_columns)
        .agg(count("*").alias("copies"), F.min("fecha_orden").alias("oldest_order"))
    )
    purchase_count = col("copies")
    return (
        orders.join(line_totals(details), INVOICE)
        .groupBy(*group_columns)
        .agg(
            count("*").alias("invoices"),
            F.sum(purchase_count * col("lines")).alias("fact_rows"),
            F.sum(purchase_count * col("units")).alias("units"),
            sum_money(purchase_count * col("amount")).alias("amount"),
            F.min("oldest_order").alias("oldest_order"),
        )
    )


def status_crosstab(purchases: DataFrame) -> DataFrame:
    """Count purchases per department and channel, with one column per status."""
    statuses = (*STATUS_LABELS.values(), UNKNOWN_STATUS)
    counts = purchases.groupBy("departamento", "tipo_compra", "estado").count()
    row_count = col("count")
    return counts.groupBy("departamento", "tipo_compra").agg(
        *(
            sum_or_zero(when(col("estado") == status, row_count)).alias(
                spaced_name(status)
            )
            for status in statuses
        ),
        F.sum(row_count).alias("total"),
    )


def delivery_lead_times(purchases: DataFrame) -> DataFrame:
    """Summarize shipping and delivery lead times for delivered orders with chronological dates."""
    order_date, ship_date, delivery_date = map(
        col, ("fecha_orden", "fecha_envio", "fecha_entrega")
    )
    has_valid_dates = (order_date <= ship_date) & (ship_date <= delivery_date)
    lead_times = {
        "ship_days": when(has_valid_dates, datediff(ship_date, order_date)),
        "delivery_days": when(has_valid_dates, datediff(delivery_date, order_date)),
    }
    return (
        purchases.where(col("estado") == DELIVERED)
        .withColumns(lead_times)
        .groupBy("departamento", "tipo_compra")
        .agg(
            count("*").alias("delivered"),
            count("delivery_days").alias("timed"),
            discrete_percentile("ship_days", 0.5).cast("int").alias("median_ship_days"),
            discrete_percentile("delivery_days", 0.5)
            .cast("int")
            .alias("median_delivery_days"),
            discrete_percentile("delivery_days", 0.9)
            .cast("int")
            .alias("p90_delivery_days"),
            avg((col("delivery_days") <= 7).cast("int")).alias("within_7_days"),
        )
    )


def orders_in_transit(
    purchases: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count orders shipped, delivered and in transit at end of day, per department and day."""
    status, ship_date, delivery_date = map(
        col, ("estado", "fecha_envio", "fecha_entrega")
    )
    shipments = purchases.groupBy(
        "departamento", status, ship_date, delivery_date
    ).count()
    is_in_transit = (
        (status == SCHEDULED) & ship_date.isNotNull() & delivery_date.isNull()
    )
    is_delivered = (status == DELIVERED) & (delivery_date >= ship_date)
    order_count = col("count")
    deltas = array(
        struct(ship_date.alias("on"), order_count.alias("change")),
        struct(delivery_date.alias("on"), (-order_count).alias("change")),
    )
    events = shipments.where(is_in_transit | is_delivered).select(
        "departamento", inline(deltas)
    )
    daily = daily_balance(events, ["departamento"], first_day, last_day)
    return daily.toDF("departamento", "day", "shipped", "delivered", "in_transit")


def daily_status_counts(
    changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count invoices entering and exiting each status per day, with the end-of-day balance."""
    deltas = array(
        struct("estado", lit(1).alias("change")),
        struct(col("previous_status").alias("estado"), lit(-1).alias("change")),
    )
    transitions = filter_status_transitions(status_log(changes)).rows
    events = transitions.select(to_date("changed_at").alias("on"), inline(deltas))
    daily = daily_balance(events.dropna(), ["estado"], first_day, last_day)
    return daily.toDF("estado", "day", "entered", "exited", "invoices")


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions per status pair and measure the time spent in the previous status."""
    status_changes = filter_status_transitions(status_log(changes))
    with_next = status_changes.following(
        {"to_estado": "estado", "moved_at": "changed_at"}
    )
    transitions = with_next.rows.dropna(subset=["to_estado"])
    elapsed_seconds = (col("moved_at") - col("changed_at")).cast("long")
    from_status_window = Window.partitionBy("from_estado")
    return (
        transitions.withColumn("minutes", floor(elapsed_seconds / 60))
        .groupBy(col("estado").alias("from_estado"), "to_estado")
        .agg(
            count("*").alias("moves"),
            discrete_percentile("minutes", 0.5).alias("median_minutes"),
            discrete_percentile("minutes", 0.9).alias("p90_minutes"),
        )
        .withColumn("share", col("moves") / F.sum("moves").over(from_status_window))
        .select(
            "from_estado",
            "to_estado",
            "moves",
            "share",
            "median_minutes",
            "p90_minutes",
        )
    )
