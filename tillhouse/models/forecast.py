"""Forecast daily demand per category a few weeks ahead."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    exp,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.daily import fill_missing_days
from tillhouse.plans.gold import exclude_cancelled, weighted_fact
from tillhouse.sources.storage import checkpoint

# Number of trailing days of history used to estimate the demand level.
_LEVEL_WINDOW_DAYS = 84
_DAYS_PER_WEEK = 7


def daily_demand(
    purchases: DataFrame, details: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the units ordered per category and day, omitting days with no demand."""
    orders = exclude_cancelled(purchases).withColumnRenamed("fecha_orden", "day")
    sales = weighted_fact(
        orders.where(col("day").between(first_day, last_day)),
        details.where(col("categoria").isNotNull() & (col("unidades") > 0)),
        ["day"],
        ["categoria"],
    )
    return sales.groupBy("categoria", "day").agg(
        sum_or_zero(col("units")).alias("units")
    )


def forecast_demand(
    purchases: DataFrame,
    details: DataFrame,
    first_day: date,
    history_end: date,
    days_ahead: int,
) -> DataFrame:
    """Return forecast and actual units per category for the days after ``history_end``.

    The forecast is a category's recent level multiplied by a weekday factor and a growth trend
    shared by all categories. Each component is a median, which makes it robust to outliers such as
    promotions and mistyped quantities.
    """
    last_day = history_end + timedelta(days_ahead)
    demand = checkpoint(daily_demand(purchases, details, first_day, last_day))
    in_history = col("day") <= history_end
    weekday_factors, growth_rate = _fit_seasonality_and_trend(
        demand.where(in_history), first_day, history_end
    )

    day_offset = datediff("day", lit(history_end))
    seasonal_trend = lit(weekday_factors)[weekday("day")] * exp(
        day_offset * growth_rate
    )
    is_recent = in_history & (day_offset > -_LEVEL_WINDOW_DAYS)
    category_window = Window.partitionBy("categoria")
    level = median(when(is_recent, try_divide("units", seasonal_trend))).over(
        category_window
    )
    demand_with_history = demand.withColumn(
        "is_known", bool_or(in_history).over(category_window)
    ).where("is_known")
    return (
        fill_missing_days(
            demand_with_history.drop("is_known"), ["categoria"], first_day, last_day
        )
        .withColumn("forecast_units", coalesce(level * seasonal_trend, lit(0.0)))
        .where(~in_history)
        .select(
            "categoria", "day", col("units").alias("actual_units"), "forecast_units"
        )
    )


def _fit_seasonality_and_trend(
    history: DataFrame, first_day: date, last_day: date
) -> tuple[list[float], float]:
    """Estimate the seven weekday factors and the daily growth rate across all categories.

    There is only one total per calendar day, so the fit runs on the driver.
    """
    daily_totals = np.zeros((last_day - first_day).days + 1)
    for day, units in history.groupBy("day").agg(F.sum("units")).collect():
        daily_totals[(day - first_day).days] = units

    weeks = daily_totals[len(daily_totals) % _DAYS_PER_WEEK :].reshape(
        -1, _DAYS_PER_WEEK
    )
    levels = np.median(weeks, axis=1)
    active_weeks = np.flatnonzero(levels)
    if len(active_weeks) < 2:
        return [1.0] * _DAYS_PER_WEEK, 0.0
    factors = np.median(weeks[active_weeks] / levels[active_weeks, None], axis=0)
    # The weeks end on last_day, so their first column is the weekday after it.
    weekday_factors = np.roll(factors, last_day.weekday() + 1)

    half = len(active_weeks) // 2
    early_weeks = active_weeks[:half]
    late_weeks = active_weeks[-half:]
    growth_rate = np.median(
        np.log(levels[late_weeks] / levels[early_weeks])
        / ((late_weeks - early_weeks) * _DAYS_PER_WEEK)
    )
    return weekday_factors.tolist(), float(growth_rate)
