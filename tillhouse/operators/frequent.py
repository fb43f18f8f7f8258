"""Single-pass detection of frequent values using a fixed-size sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    spark_partition_id,
)

from tillhouse.operators.frames import stack_columns

# Pre-merge sketches in groups of this many tasks so that no single task receives them all.
_MERGE_FAN_IN = 512
# For a sketch tracking k values, the count error is at most this factor times rows / k.
_ERROR_FACTOR = 3.5


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find each column's non-null values with an estimated row share of at least ``min_share``.

    Returns ``column_name``, ``value``, ``estimated_rows`` and the exact ``total_rows``. The error
    is at most ``max_error`` times the total. Only sketches are shuffled, not the raw values.
    """
    max_items_tracked = lit(math.ceil(_ERROR_FACTOR / max_error))
    k = lit(math.ceil(1 / max(min_share - max_error, max_error)) + 1)
    sketches = (
        stack_columns(df, columns)
        .withColumn("tasks", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("column_name", "tasks")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        sketches.select(
            "column_name", inline(top_k).alias("value", "estimated_rows"), "total_rows"
        )
        .where(col("value").isNotNull())
        .where(col("estimated_rows") >= min_share * col("total_rows"))
    )
