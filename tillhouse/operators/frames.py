"""DataFrame operators for renaming, tagging, unioning, projecting, counting and previewing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, current_timestamp, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.names import camel_name, column_named, spaced_name
from tillhouse.functions.text import decode_uri


def _rename_all(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    names = [rename_fn(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would get the same name: {duplicates}")
    return df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with ``_``."""
    return _rename_all(df, spaced_name)


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Convert ``CamelCase`` column names to ``snake_case``."""
    return _rename_all(df, camel_name)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring names that are not in the DataFrame."""
    return _rename_all(df, lambda name: new_names.get(name, name))


def stringify_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except ``keep`` to string, so typed and text feeds have matching types."""
    to_cast = [
        name for name, dtype in df.dtypes if dtype != "string" and name not in keep
    ]
    return df.withColumns({name: column_named(name).cast("string") for name in to_cast})


def tag_source(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add a literal column identifying the source of the rows."""
    return df.withColumn(name, lit(value))


def stamp_load_time(
    df: DataFrame, name: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Set a column to ``loaded_at``, defaulting to the query or micro-batch start time."""
    return df.withColumn(
        name, current_timestamp() if loaded_at is None else lit(loaded_at)
    )


def add_source_file(df: DataFrame, name: str) -> DataFrame:
    """Add the base name of each row's source file. Must be applied before any union or join."""
    return df.withColumn(name, decode_uri("_metadata.file_name"))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"required columns are missing: {missing}")


def project_contract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, raising an error if any are missing."""
    require_columns(df, columns)
    return df.select(*(column_named(name) for name in columns))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query."""
    counts = (
        table.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return union_feeds(*counts)


def preview_rows(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, one row per input row and column."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so Spark cannot inline them into downstream filters."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def values_to_df(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame of literals, used to include empty groups in reports."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, without a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl).coalesce(1)
