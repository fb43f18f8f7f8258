"""Filtering against a key set too large to broadcast, without shuffling most of the rows.

The keys are summarized in a Bloom filter, a bounded-size table that can be broadcast for any number
of keys. As a join prefilter, it affects only which rows are shuffled, never the join result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.names import column_named
from tillhouse.operators.joins import join_lookup
from tillhouse.session import is_broadcastable

# Each key sets a few bits in one 64-bit word. The false positive rate is about 5% at 10M keys.
_WORDS = 2**20
_BITS_PER_KEY = 4


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys``, plus a few false positives. No row is shuffled."""
    return _join_bloom_filter(rows, keys, key, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join, shuffling only the rows that may match. Both sides may be scanned twice."""
    if is_broadcastable(keys) or is_broadcastable(rows):
        return join_lookup(rows, keys, key, "left_anti")
    false_positives = join_lookup(
        apply_bloom_filter(rows, keys, key), keys, key, "left_anti"
    )
    return false_positives.unionByName(_join_bloom_filter(rows, keys, key, "left_anti"))


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, how: str
) -> DataFrame:
    # Align the key types, because equal numbers of different types hash differently.
    keys = keys.select(column_named(key).cast(rows.schema[key].dataType).alias(key))
    key_hash = xxhash64(column_named(key))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), _WORDS)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
