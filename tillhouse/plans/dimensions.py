"""Customer and product dimensions, and order status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.frames import union_feeds
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.current import CHANGE_ORDER
from tillhouse.schema import DELETED_STATUS, INVOICE, SOURCE_FILE


def customer_dimension(purchases: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, versioned on segment and department by order date.

    Rows are first aggregated by customer and day, so each window partition has at most one row
    per calendar day, even for the high-volume walk-in customer.
    """
    daily = (
        purchases.dropna(
            subset=["cliente_id", "fecha_orden", "tipo_cliente", "departamento"]
        )
        .groupBy("cliente_id", "fecha_orden")
        .agg(
            F.max(struct("tipo_cliente", "departamento")).alias("state"),
            F.max("nombre_cliente").alias("nombre_cliente"),
            F.max("num_documento").alias("num_documento"),
            count("*").alias("purchases"),
        )
    )
    date_window = Window.partitionBy("cliente_id").orderBy("fecha_orden")
    is_new_version = ~lag("state").over(date_window).eqNullSafe(col("state"))
    attributes = struct("state.*", "nombre_cliente", "num_documento")
    versions = (
        daily.withColumn("starts_run", is_new_version)
        .withColumn("version", count_if("starts_run").over(date_window).cast("int"))
        .groupBy("cliente_id", "version")
        .agg(
            max_by(attributes, "fecha_orden").alias("last"),
            F.min("fecha_orden").alias("valid_from"),
            F.sum("purchases").alias("purchases"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("cliente_id").orderBy("version")
    )
    return versions.select(
        "cliente_id",
        "version",
        "last.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "purchases",
    )


def with_customer_version(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``customer_dimension`` ``version`` in effect on each order date, or null if none.

    The as-of lookup runs once per customer and day, by unioning order dates with version start
    dates and forward-filling. This avoids joining each walk-in order to every walk-in version.
    """
    key = ["cliente_id", "fecha_orden"]
    starts = customers.select(
        "cliente_id", col("valid_from").alias("fecha_orden"), "version"
    )
    timeline = union_feeds(starts, orders.select(*key).dropna())
    date_window = Window.partitionBy("cliente_id").orderBy("fecha_orden")
    versions = (
        timeline.groupBy(*key)
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(date_window))
    )
    return join_lookup(orders, versions, key, "left").select(*orders.columns, "version")


def product_dimension(details: DataFrame) -> DataFrame:
    """Return one row per product, with its most frequent category and subcategory pair."""
    category_cols = ("categoria", "subcategoria")
    is_complete = col("categoria").isNotNull() & col("subcategoria").isNotNull()
    category_stats = (
        details.where(is_non_empty(col("producto")))
        .groupBy("producto", *category_cols, SOURCE_FILE)
        .agg(
            count("*").alias("lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    votes = when(
        is_complete, F.sum("lines").over(Window.partitionBy("producto", *category_cols))
    )
    mode = F.min(
        when(is_complete, struct((-col("votes")).alias("against"), *category_cols))
    )
    products = (
        category_stats.withColumn("votes", votes)
        .groupBy("producto")
        .agg(
            mode.alias("majority"),
            F.sum("lines").alias("lines"),
            (F.sum(when(is_complete, col("lines"))) - F.max("votes")).alias(
                "conflicting"
            ),
            count_distinct(SOURCE_FILE).alias("retailers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return products.select(
        "producto",
        "majority.categoria",
        "majority.subcategoria",
        "lines",
        coalesce("conflicting", lit(0)).alias("conflicting_lines"),
        "retailers",
        "first_seen",
        "last_seen",
    )


def status_log(changes: DataFrame) -> OrderedGroups:
    """Return each invoice's deduplicated changes in order, with the status after each change.

    Changes per invoice are unbounded, so each log is scanned in chunks rather than by one task.
    """
    status = when(col("deleted"), DELETED_STATUS).otherwise(col("estado"))
    change_log = changes.select(
        INVOICE, *CHANGE_ORDER, status.alias("estado")
    ).distinct()
    return OrderedGroups.of(change_log, [INVOICE], CHANGE_ORDER)


def filter_status_transitions(change_log: OrderedGroups) -> OrderedGroups:
    """Add ``previous_status`` (null if none) and keep the changes whose status differs from it."""
    with_previous = change_log.previous({"previous_status": "estado"})
    return with_previous.where(~col("estado").eqNullSafe(col("previous_status")))


def order_status_history(changes: DataFrame) -> DataFrame:
    """Return one validity period per invoice and status transition, with no gaps or overlaps."""
    periods = (
        filter_status_transitions(
            status_log(changes).numbered("position", size_as="log_size")
        )
        .numbered("version")
        .following({"valid_to": "changed_at", "next_position": "position"})
    )
    end_position = coalesce("next_position", col("log_size") + 1)
    return periods.rows.select(
        INVOICE,
        col("version").cast("int"),
        "estado",
        col("changed_at").alias("valid_from"),
        "valid_to",
        (end_position - col("position")).alias("changes"),
    )
