"""Data skipping: cluster a table by key so that selective lookups read only a small part of it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tillhouse.operators.sieves import apply_bloom_filter
from tillhouse.session import is_broadcastable
from tillhouse.sources.storage import Materializer

# Maximum number of key ranges pushed down to a scan. More keys make the ranges wider.
_MAX_RANGES = 32


def cluster_by_key(df: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Range-partition by ``key`` and sort within partitions. Small tables skip the shuffle."""
    partitioned = (
        df if is_broadcastable(df) else df.repartitionByRange(key, *tie_breakers)
    )
    return partitioned.sortWithinPartitions(key)


def build_key_filter(
    keys_df: DataFrame, key: str, store: Materializer
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose ``key`` is in ``keys_df`` and drops most others.

    Parquet skips files, row groups and pages outside the key ranges. The remaining rows are not
    shuffled: they are semi-joined to the keys if broadcastable, or to a Bloom filter otherwise.
    """
    keys = store(keys_df.select(key).dropna().distinct())
    range_predicate = _build_range_predicate(keys, key)

    def apply_filter(df: DataFrame) -> DataFrame:
        filtered = df.where(range_predicate)
        filtered = (
            filtered.join(keys, key, "left_semi")
            if is_broadcastable(keys)
            else apply_bloom_filter(filtered, keys, key)
        )
        return filtered.select(*df.columns)

    return apply_filter


def _build_range_predicate(keys: DataFrame, key: str) -> Column:
    ranges = [(value, value) for (value,) in keys.take(_MAX_RANGES + 1)]
    if len(ranges) > _MAX_RANGES:
        partitions = keys.repartitionByRange(_MAX_RANGES, key).groupBy(
            spark_partition_id()
        )
        ranges = [row[1:] for row in partitions.agg(F.min(key), F.max(key)).collect()]
    return reduce(
        or_, (col(key).between(low, high) for low, high in ranges), lit(False)
    )
