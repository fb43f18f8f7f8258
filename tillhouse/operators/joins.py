"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only if a shuffle feeds the join directly
and the next step does not need the join's partitioning. These joins therefore detect hot keys up
front, salt them into buckets, and replicate the other side's matching rows to every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tillhouse.functions.labels import lookup_literal
from tillhouse.functions.names import column_named
from tillhouse.operators.frequent import frequent_values
from tillhouse.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from tillhouse.sources.storage import Materializer

# Keys with at least this share of the rows are salted, which limits them to about a hundred.
# Milder skew is left to AQE, which can split the shuffle partitions this module produces.
HOT_SHARE = 0.01

_SALT = "_salt"
# Use several salt buckets per shuffle partition so that partition sizes even out.
_SALTS_PER_PARTITION = 8
# Target sample size (bytes of key data) and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 2**18
_MIN_SAMPLE_SHARE = 0.01
# For long-tailed lookups: the maximum number of keys to broadcast, the maximum bytes per key, and
# the sampling fraction used to find the most frequent keys.
_COMMON_KEYS = 30_000
_COMMON_KEY_BYTES = 512
_COMMON_SAMPLE_SHARE = 0.05


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Prune unused columns first,
    because the salt hashes every column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    keys = _resolve_join_keys(on, rows, lookup)
    if is_broadcastable(lookup) or is_broadcastable(rows):
        return rows.join(lookup, keys, how)
    return _salted_join(rows, lookup, keys, how, find_hot_keys(rows, keys), {})


def join_long_tailed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    store: Materializer,
    first: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Like ``join_lookup``, for a large lookup where a few keys match most rows (e.g. products).

    Frequent keys use a broadcast join, and only the remaining rows are shuffled. Sampling affects
    the join strategy for a row, never the result. ``rows`` is scanned several times, so pass any
    expensive row-level transformation that should run before the join as ``first``.
    """
    if is_broadcastable(lookup) or is_broadcastable(rows):
        return join_lookup(first(rows), lookup, key, how)
    sample = rows.select(column_named(key)).sample(_COMMON_SAMPLE_SHARE, seed=0)
    key_counts = sample.groupBy(column_named(key)).agg(count("*").alias("_uses"))
    size_bytes = F.sum(octet_length(to_json(struct("*")))).alias("_bytes")
    eligible_keys = (
        lookup.groupBy(column_named(key))
        .agg(size_bytes)
        .where(col("_bytes") <= _COMMON_KEY_BYTES)
    )
    ranked = key_counts.join(eligible_keys.hint("merge"), key).orderBy(desc("_uses"))
    common_keys = broadcast(store(ranked.limit(_COMMON_KEYS).select(column_named(key))))
    common_df, rare_df = (
        first(rows.join(common_keys, key, join_type))
        for join_type in ("left_semi", "left_anti")
    )
    common_df = common_df.join(
        broadcast(lookup.join(common_keys, key, "left_semi")), key, how
    )
    return common_df.unionByName(join_lookup(rare_df, lookup, key, how))


def join_header_lines(
    headers: DataFrame, lines: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join headers to lines, handling skew on either side. Join keys appear first, once.

    Rows with null or unmatched keys are dropped, and duplicate keys fan out.
    """
    keys = _resolve_join_keys(on, headers, lines)
    if is_broadcastable(headers) or is_broadcastable(lines):
        return headers.join(lines, keys)
    hot_line_keys = find_hot_keys(lines, keys)
    hot_header_keys = find_hot_keys(headers, keys)
    joined = _salted_join(lines, headers, keys, "inner", hot_line_keys, hot_header_keys)
    non_key_columns = [
        name for name in (*headers.columns, *lines.columns) if name not in keys
    ]
    return joined.select(*map(column_named, (*keys, *non_key_columns)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return ``{key hash: row share}`` for keys with roughly ``HOT_SHARE`` of the rows or more.

    Shares are estimated from a sample. Sampling error affects join balance, never join results.
    """
    keys_df = df.select(*map(column_named, keys))
    fraction = _SAMPLE_BYTES / max(estimate_size_bytes(keys_df), _SAMPLE_BYTES)
    sample = keys_df.sample(max(fraction, _MIN_SAMPLE_SHARE), seed=0)
    hashes = sample.select(when(~_has_null(keys), _hash_columns(keys)).alias("key"))
    frequent = frequent_values(hashes, ["key"], HOT_SHARE, HOT_SHARE / 4)
    hot_keys = frequent.where(col("estimated_rows") > 1).collect()
    return {row.value: row.estimated_rows / row.total_rows for row in hot_keys}


def _resolve_join_keys(
    on: str | Sequence[str], left: DataFrame, right: DataFrame
) -> list[str]:
    """Return the join keys, requiring matching types because a number's hash depends on its type."""
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        types = [df.schema[key].dataType.simpleString() for df in (left, right)]
        if types[0] != types[1]:
            raise ValueError(f"{key} must have one type on both sides, not {types}")
    return keys


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.hash(*map(column_named, columns))


def _has_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, (column_named(name).isNull() for name in columns))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: Mapping[int, float],
    right_hot_keys: Mapping[int, float],
) -> DataFrame:
    """Join with salting. Keys hot on both sides are split on ``left``, which should be larger."""
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def get_bucket_counts(shares: Mapping[int, float]) -> dict[int, int]:
        max_buckets = num_partitions * _SALTS_PER_PARTITION
        return {key: math.ceil(share * max_buckets) for key, share in shares.items()}

    left_buckets = get_bucket_counts(left_hot_keys)
    right_buckets = get_bucket_counts(
        {
            key: share
            for key, share in right_hot_keys.items()
            if key not in left_hot_keys
        }
    )
    salted_left = _with_salt(left, keys, cut=left_buckets, copy=right_buckets)
    salted_right = _with_salt(right, keys, cut=right_buckets, copy=left_buckets)

    # A shuffle hash join is cheaper than sort-merge but cannot spill, so partitions must be small.
    if (
        not right_hot_keys
        and estimate_size_bytes(right)
        <= get_broadcast_threshold(left.sparkSession) * num_partitions
    ):
        salted_right = salted_right.hint("shuffle_hash")
    return salted_left.join(salted_right, [_SALT, *keys], how).drop(_SALT)


def _with_salt(
    df: DataFrame, keys: Sequence[str], cut: Mapping[int, int], copy: Mapping[int, int]
) -> DataFrame:
    """Assign each row of a ``cut`` key to one salt bucket; replicate ``copy`` key rows to all.

    The salt is a deterministic function of the row and its input partition, so task retries send
    each row to the same partition. Null keys never match and are also spread out. All other keys
    use their own hash as the salt, which sorts faster than strings with a common prefix.
    """
    key_hash = _hash_columns(keys)
    row_hash = F.hash(spark_partition_id(), _hash_columns(df.columns))
    salt = when(_has_null(keys), row_hash)
    if cut:
        salt = salt.when(
            key_hash.isin(*cut), pmod(row_hash, lookup_literal(key_hash, cut))
        )
    salted = df.withColumn(_SALT, salt.otherwise(key_hash))
    if not copy:
        return salted
    all_buckets = sequence(lit(0), lookup_literal(key_hash, copy) - 1)
    salts = when(key_hash.isin(*copy) & ~_has_null(keys), all_buckets).otherwise(
        array(_SALT)
    )
    return salted.withColumn(_SALT, explode(salts))
