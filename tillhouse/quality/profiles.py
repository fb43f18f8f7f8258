"""Data profiling for raw values and the results of silver conversions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.frames import values_to_df, stack_columns, union_feeds
from tillhouse.operators.frequent import frequent_values
from tillhouse.plans.silver import (
    clean_purchases,
    split_customer_code,
    purchase_conversions,
)
from tillhouse.schema import DEFAULT_AS_OF, DOCUMENT_MIN_LENGTH, INVOICE

_DATE_COLUMNS = ("fecha_orden", "fecha_entrega", "fecha_envio")


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("rows")))


def _count_values(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Count each distinct row of ``df``, adding zero-count rows so every column is reported."""
    zero_counts = values_to_df(df.sparkSession, "column_name", columns).withColumn(
        "rows", lit(0)
    )
    counts = df.groupBy(*df.columns).agg(count("*").alias("rows"))
    return union_feeds(counts, zero_counts).withColumn("table_name", lit(table_name))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, blank, padded and distinct values in each string column of each table."""

    def value_counts(name: str, df: DataFrame) -> DataFrame:
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        return _count_values(name, stack_columns(df, string_columns), string_columns)

    value, trimmed = col("value"), trim("value")
    counts = union_feeds(*(value_counts(name, df) for name, df in tables.items()))
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        _count_rows_where(value.isNull()).alias("nulls"),
        _count_rows_where(trimmed == "").alias("blanks"),
        _count_rows_where((trimmed != "") & (trimmed != value)).alias("padded"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def count_conversion_losses(
    table_name: str, raw_df: DataFrame, conversions: Mapping[str, Column]
) -> DataFrame:
    """Count missing, converted and lost values per column, with the most frequent lost value.

    A value is lost if conversion turns it into null. Only lost values are grouped by their raw
    string, which keeps the shuffle small.
    """
    outcomes = (
        struct(
            lit(name).alias("column_name"),
            col(name).isNull().alias("is_missing"),
            when(converted.isNull(), col(name)).alias("lost_value"),
        )
        for name, converted in conversions.items()
    )
    counts = _count_values(
        table_name, raw_df.select(inline(array(*outcomes))), list(conversions)
    )
    is_lost = col("lost_value").isNotNull()
    most_frequent = F.min(when(is_lost, struct(-col("rows"), "lost_value")))
    return counts.groupBy("table_name", "column_name").agg(
        _count_rows_where(col("is_missing")).alias("missing"),
        _count_rows_where(~col("is_missing") & ~is_lost).alias("converted"),
        _count_rows_where(is_lost).alias("lost"),
        most_frequent["lost_value"].alias("top_lost_value"),
        coalesce(F.max(when(is_lost, col("rows"))), lit(0)).alias("top_lost_count"),
    )


def profile_date_formats(raw_purchases: DataFrame) -> DataFrame:
    """Count total and parsed dates per format pattern (``9`` for a digit, ``a`` for a letter).

    Dates have low cardinality, so each distinct string is counted first and parsed only once.
    """
    value_counts = (
        stack_columns(raw_purchases, _DATE_COLUMNS, keep=["tipo_compra"])
        .dropna(subset=["value"])
        .groupBy("tipo_compra", "column_name", "value")
        .agg(count("*").alias("rows"))
    )
    column_name = col("column_name")
    source_columns = {
        name: when(column_name == name, col("value")) for name in _DATE_COLUMNS
    }
    parsed_date = coalesce(*(purchase_conversions()[name] for name in _DATE_COLUMNS))
    pattern = regexp_replace(regexp_replace("value", "[0-9]", "9"), "[A-Za-z]", "a")
    return (
        value_counts.withColumns(source_columns)
        .withColumn("day", parsed_date)
        .groupBy("tipo_compra", "column_name", pattern.alias("shape"))
        .agg(
            F.sum("rows").alias("value_count"),
            _count_rows_where(col("day").isNotNull()).alias("parsed"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )


def audit_document_numbers(raw_purchases: DataFrame) -> DataFrame:
    """Count missing, padded, all-zero and non-numeric document numbers per channel and type."""
    was_padded = length(split_customer_code()[1]) < DOCUMENT_MIN_LENGTH
    flagged_purchases = raw_purchases.withColumn("was_padded", was_padded)
    document_number = col("num_documento")
    return (
        clean_purchases(flagged_purchases, DEFAULT_AS_OF, keep=["was_padded"])
        .groupBy("tipo_compra", "tipo_documento")
        .agg(
            count("*").alias("purchases"),
            count_distinct("cliente_id").alias("customers"),
            count_distinct(document_number).alias("documents"),
            count_if(document_number.isNull()).alias("missing"),
            count_if("was_padded").alias("padded"),
            count_if(document_number.rlike(r"\A0+\z")).alias("all_zeros"),
            count_if(document_number.rlike("[^0-9]")).alias("non_digit"),
        )
    )


def find_heavy_hitters(
    details: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find invoices and products with at least ``min_share`` of all lines, with estimated counts.

    There are no false negatives, and no value below ``min_share - 2 * max_error`` is returned.
    """
    hot_keys = frequent_values(
        details, [INVOICE, "producto"], min_share - max_error, max_error
    )
    return hot_keys.toDF("column_name", "value", "estimated_lines", "total_lines")
