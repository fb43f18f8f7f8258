"""Invoice anomaly scores, with the main reason for each to support review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    nullif,
    signum,
    struct,
    when,
)

from tillhouse.functions.numbers import sum_money, sum_or_zero, to_money
from tillhouse.functions.text import plain_label
from tillhouse.operators.joins import join_lookup
from tillhouse.schema import INVOICE
from tillhouse.sources.storage import materialize

# Each feature is scored within a peer group of invoices that match on these context features.
_FEATURE_CONTEXTS = {
    "amount": ("channel", "segment"),
    "units": ("segment", "lines"),
    "offers": ("lines",),
    "payment": ("channel", "amount"),
    "seller": ("channel", "department"),
}


def _magnitude_bucket(column_name: str) -> Column:
    """Bucket a numeric column on a signed log2 scale; each bucket spans about a factor of two."""
    value = col(column_name).cast("double")
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("int").cast("string")


def _feature_columns() -> dict[str, Column]:
    return {
        "channel": col("tipo_compra"),
        "segment": plain_label("tipo_cliente"),
        "department": plain_label("departamento"),
        "payment": plain_label("metodo_pago"),
        "seller": plain_label("vendedor"),
        "amount": _magnitude_bucket("amount"),
        "units": _magnitude_bucket("units"),
        "lines": _magnitude_bucket("lines"),
        "offers": ceil(4 * col("offer_lines") / col("lines")).cast("string"),
    }


def score_suspicious_invoices(
    latest_purchases: DataFrame, details: DataFrame
) -> DataFrame:
    """Score each invoice by how rare its feature values are within their peer groups.

    Amount, units, offers, payment method and seller each score the log ratio of the peer group's
    mode count to the count of the invoice's value. For example, cash is normal in general but
    anomalous for a very large online order. ``score`` is the sum of the five, where 0 is entirely
    typical, and ``main_reason`` names the largest contributor. Missing values are treated as data
    gaps and score 0.
    """
    invoice_totals = details.groupBy(INVOICE).agg(
        count("*").alias("lines"),
        count("oferta_id").alias("offer_lines"),
        sum_or_zero(col("unidades")).alias("units"),
        sum_money(to_money(col("subtotal"))).alias("amount"),
    )
    features = _feature_columns()
    output_columns = (
        INVOICE,
        "tipo_compra",
        "metodo_pago",
        "vendedor",
        *invoice_totals.columns[1:],
    )
    feature_keys = {
        feature: struct(
            lit(feature).alias("trait"),
            array(*(features[name] for name in context)).alias("context"),
            nullif(features[feature], lit("")).alias("value"),
        )
        for feature, context in _FEATURE_CONTEXTS.items()
    }
    invoices = materialize(
        latest_purchases.join(invoice_totals, INVOICE).select(
            *output_columns,
            *(key.alias(f"{feature}_cell") for feature, key in feature_keys.items()),
        )
    )

    value_counts = materialize(
        invoices.select(
            explode(array(*(f"{feature}_cell" for feature in feature_keys))).alias(
                "cell"
            )
        )
        .where(col("cell.value").isNotNull())
        .groupBy("cell")
        .count()
        .withColumn("peers", struct("cell.trait", "cell.context"))
    )
    mode_counts = value_counts.groupBy("peers").agg(F.max("count").alias("commonest"))
    rarity = log(col("commonest") / col("count")).alias("surprise")
    rarity_scores = materialize(
        join_lookup(value_counts, mode_counts, "peers").select("cell", rarity)
    )
    for feature in feature_keys:
        score_lookup = rarity_scores.toDF(f"{feature}_cell", f"{feature}_surprise")
        invoices = join_lookup(invoices, score_lookup, f"{feature}_cell", "left")

    feature_scores = {
        feature: coalesce(f"{feature}_surprise", lit(0.0)) for feature in feature_keys
    }
    top_contributor = greatest(
        *(
            struct(feature_scores[feature].alias("size"), lit(feature).alias("trait"))
            for feature in feature_keys
        )
    )
    return invoices.select(
        *output_columns,
        sum(feature_scores.values()).alias("score"),
        when(top_contributor["size"] > 0, top_contributor["trait"]).alias(
            "main_reason"
        ),
    )
