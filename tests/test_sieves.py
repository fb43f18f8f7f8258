"""Bloom filtering affects which rows are shuffled but never changes the join result."""

from __future__ import annotations

import pytest

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import sieves


@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull", "roomy"])
def test_bloom_anti_join_matches_left_anti_join(spread_spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "_WORDS", words)
    values = [*map(str, range(300)), *["7", "8", "", None] * 20]
    df = make_df(spread_spark, enumerate(values), "id int, key string")
    keys_df = make_df(
        spread_spark, [(None,), *((str(n),) for n in range(0, 400, 2))], "key string"
    )
    unmatched_df = sieves.bloom_anti_join(df, keys_df, "key")
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        df.join(keys_df, "key", "left_anti")
    )
