"""Predict order cancellation and delivery time from features available at order time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    datediff,
    dayofweek,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    when,
)

from tillhouse.functions.text import plain_label
from tillhouse.operators.joins import join_lookup
from tillhouse.schema import CANCELLED, DELIVERED, INVOICE
from tillhouse.sources.storage import materialize

MAX_DELIVERY_DAYS = 60
_CATEGORICAL_COLUMNS = (
    "tipo_compra",
    "tipo_cliente",
    "departamento",
    "metodo_pago",
    "vendedor",
)
# Smoothing strength: at this many orders, a value's own mean and the global mean weigh equally.
_PRIOR_ORDERS = 20


def _feature_tokens() -> Column:
    """Build feature tokens like ``metodo_pago=EFECTIVO``, with case and padding normalized."""
    features = {name: plain_label(name) for name in _CATEGORICAL_COLUMNS}
    features["weekday"] = dayofweek("fecha_orden").cast("string")
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def _split_train_and_score(
    invoices: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split orders at ``cutoff`` into a training set and a scoring set.

    Identical training examples are aggregated into one row, with their count as ``weight``.
    """
    is_later = (col("fecha_orden") >= cutoff).alias("is_later")
    orders = materialize(
        invoices.select(
            INVOICE, label.alias("outcome"), _feature_tokens().alias("traits"), is_later
        )
    )
    training_data = (
        orders.where(~col("is_later") & col("outcome").isNotNull())
        .groupBy("traits", col("outcome").cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    return materialize(training_data), orders.where("is_later")


def _count_and_sum(training_data: DataFrame) -> tuple[float, float]:
    count, label_sum = training_data.agg(
        F.sum("weight"), F.sum(col("weight") * col("label"))
    ).first()
    return count or 0.0, label_sum or 0.0


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _fit_and_predict(
    estimator: Estimator,
    training_data: DataFrame,
    scoring_data: DataFrame,
    global_mean: float,
    link: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Fit ``estimator`` on smoothed target encodings and apply the model to ``scoring_data``.

    Encodings come from a lookup table with one row per feature value, so the model has one
    coefficient per feature regardless of cardinality. Training uses leave-one-out encoding.
    Adds the linear predictor as ``linear``. It is computed from the coefficients because Spark
    cannot serialize a fitted regression model once the session has used an ``Observation``.
    """
    aggregations = F.sum("weight").alias("orders"), F.sum(
        col("weight") * col("label")
    ).alias("total")
    target_stats = (
        training_data.withColumn("trait", explode("traits"))
        .groupBy("trait")
        .agg(*aggregations)
    )
    target_stats = materialize(target_stats)
    feature_names = [
        f"effect_{index}" for index in range(len(_CATEGORICAL_COLUMNS) + 1)
    ]

    def encode_features(
        df: DataFrame, held_out_count: int, held_out_sum: Column
    ) -> DataFrame:
        smoothed_sum = col("total") - held_out_sum + _PRIOR_ORDERS * global_mean
        effect = link(
            smoothed_sum / (col("orders") - held_out_count + _PRIOR_ORDERS)
        ) - link(lit(global_mean))
        for index, name in enumerate(feature_names):
            df = df.withColumn("trait", col("traits")[index])
            df = join_lookup(df, target_stats, "trait", "left")
            df = df.withColumn(name, coalesce(effect, lit(0.0))).drop(
                *target_stats.columns
            )
        return materialize(df).withColumn(
            "features", array_to_vector(array(*feature_names))
        )

    model = estimator.fit(encode_features(training_data, 1, col("label")))
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        col(name) * coefficient
        for name, coefficient in zip(feature_names, coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return encode_features(scoring_data, 0, lit(0.0)).withColumn(
        "linear", linear_predictor
    )


def cancellation_risk(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order from ``cutoff`` on.

    Trains a logistic regression on earlier cancelled and delivered orders. If either class is
    missing, every order gets the smoothed cancellation rate of the training set.
    """
    status = col("estado")
    label = when(status.isin(CANCELLED, DELIVERED), status == CANCELLED)
    training_data, scoring_data = _split_train_and_score(invoices, label, cutoff)
    closed_count, cancelled_count = _count_and_sum(training_data)
    if 0 < cancelled_count < closed_count:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / closed_count,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        scoring_data = _fit_and_predict(
            estimator,
            training_data,
            scoring_data,
            cancelled_count / closed_count,
            _logit,
        )
        probability = 1 / (1 + exp(-col("linear")))
    else:
        probability = lit((cancelled_count + 1) / (closed_count + 2))
    return scoring_data.select(INVOICE, "outcome", probability).toDF(
        INVOICE, "cancelled", "probability"
    )


def delivery_days(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted and actual delivery time, in days, of each order from ``cutoff`` on.

    Trains a ridge regression on earlier delivered orders, using a single-pass solver.
    """
    days = datediff("fecha_entrega", "fecha_orden")
    label = when(
        (col("estado") == DELIVERED) & days.between(0, MAX_DELIVERY_DAYS), days
    )
    training_data, scoring_data = _split_train_and_score(invoices, label, cutoff)
    delivered_count, total_days = _count_and_sum(training_data)
    if training_data.select("label").distinct().limit(2).count() == 2:
        estimator = LinearRegression(
            weightCol="weight",
            regParam=_PRIOR_ORDERS / delivered_count,
            standardization=False,
            solver="normal",
        )
        scoring_data = _fit_and_predict(
            estimator, training_data, scoring_data, total_days / delivered_count
        )
        prediction = least(greatest("linear", lit(0.0)), lit(float(MAX_DELIVERY_DAYS)))
    else:
        prediction = lit(total_days / delivered_count if delivered_count else 0.0)
    predictions = scoring_data.select(INVOICE, "outcome", prediction)
    return predictions.toDF(INVOICE, "actual_days", "predicted_days")
