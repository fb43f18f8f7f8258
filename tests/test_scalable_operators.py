"""Skew-aware operators return the same results as brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, when

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.matching.customers import find_similar_names
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.frequent import frequent_values
from tillhouse.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tillhouse.operators.near_match import find_pairs_one_edit_apart
from tillhouse.operators.ordered import OrderedGroups, exact_quantiles
from tillhouse.reports.sales import seller_ranking


def make_keyed_df(spark, keys: list, index_column: str):
    return make_df(
        spark,
        [(key, index) for index, key in enumerate(keys)],
        f"key string, {index_column} int",
    )


def test_join_fans_out_duplicates_and_drops_null_and_unmatched_keys(spread_spark):
    unique_keys = [str(index) for index in range(200)]
    shared_keys = ["both"] * 9 + ["", None] + unique_keys
    headers_df = make_keyed_df(
        spread_spark, ["a"] * 2 + ["b"] * 40 + ["lone"] + shared_keys, "h"
    )
    lines_df = make_keyed_df(
        spread_spark, ["a"] * 150 + ["b"] + ["orphan"] + shared_keys, "l"
    )
    joined_df = joins.join_header_lines(headers_df, lines_df, "key")
    assert joined_df.columns == ["key", "h", "l"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        headers_df.join(lines_df, "key")
    )
    assert joined_df.count() == 2 * 150 + 40 + 81 + 1 + 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spread_spark, how):
    df = make_keyed_df(
        spread_spark,
        ["hot"] * 90 + ["lost"] * 90 + [None] * 50 + ["cold", "other"],
        "r",
    )
    lookup_df = make_keyed_df(spread_spark, ["hot", "hot", "cold", "unused", None], "x")
    salted_df = joins.join_lookup(df, lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_supports_composite_join_keys(spread_spark, how):
    keys = [("a", 1)] * 60 + [("a", None)] * 40 + [(None, 1), ("a", 2), ("b", 1)]
    df = make_df(
        spread_spark,
        [(*key, n) for n, key in enumerate(keys)],
        "k string, j int, r int",
    )
    lookup_rows = [("a", 1, "hot"), ("a", None, "never"), ("b", 1, "cold")]
    lookup_df = make_df(spread_spark, lookup_rows, "k string, j int, x string")
    salted_df = joins.join_lookup(df, lookup_df, ["k", "j"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, ["k", "j"], how)
    )


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(ValueError, match="one type"):
        joins.join_lookup(
            make_df(spark, [], "key int"), make_df(spark, [], "key long"), "key"
        )


def test_lookup_uses_shuffled_hash_join_only_for_small_partitions(spark):
    session = spark.newSession()
    df = session.range(30_000).select((col("id") % 7).alias("key"), "id")
    lookup_df = session.range(1_000).toDF("key")
    for threshold, strategy in [
        ("4000", "ShuffledHashJoin"),
        ("1000", "SortMergeJoin"),
    ]:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert strategy in get_physical_plan(joins.join_lookup(df, lookup_df, "key"))


def test_hot_key_is_distributed_across_partitions(spread_spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    lines_df = spread_spark.range(30_000).select(key, "id")
    joined_df = joins.join_lookup(
        lines_df, spread_spark.range(30_000).toDF("key"), "key"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert list(joins.find_hot_keys(lines_df, ["key"]).values()) == [
        pytest.approx(1 / 3, abs=0.02)
    ]
    assert max(partition_sizes) < 1.35 * sum(partition_sizes) / len(partition_sizes)


def test_customers_with_common_name_are_paired_in_hash_buckets(spread_spark):
    # Synthetic customer names.
    names = (
        ["Cliente Varios"] * 60 + ["Clientes Varios"] * 3 + ["Rosa Quispe Mamani", None]
    )
    customers = [("Lima", name, customer_id) for customer_id, name in enumerate(names)]
    schema = "departamento string, nombre_cliente string, cliente_id int"
    pairs_df = find_similar_names(make_df(spread_spark, customers * 2, schema))
    expected = {
        (a, b, int(names[a] != names[b])) for a, b in combinations(range(63), 2)
    }
    assert Counter(collect_sorted_rows(pairs_df)) == Counter(expected)
    assert "pmod(hash(" in get_physical_plan(pairs_df)


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    n = col("id")
    frequent_value = (
        when(n % 3 == 0, "third").when(n % 20 == 1, "some").when(n % 20 == 2, None)
    )
    value = frequent_value.otherwise(n.cast("string"))
    df = spark.range(0, 120_000, 1, 6).select(value.alias("v"))
    estimates = {
        row.value: row for row in frequent_values(df, ["v"], 0.02, 0.005).collect()
    }
    assert estimates.keys() == {"third", "some"}
    assert estimates["third"].total_rows == 120_000
    assert abs(estimates["third"].estimated_rows - 40_000) <= 600
    assert abs(estimates["some"].estimated_rows - 4_000) <= 600


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunked_windows_match_builtin_windows(spread_spark, keys):
    rng = random.Random(2)
    key_values = ["hot"] * 12 + [None, None, "a", "z"]
    rows = [
        (rng.choice(key_values), position, rng.randint(-3, 3), rng.choice(["x", None]))
        for position in range(300)
    ]
    df = make_df(spread_spark, rows, "key string, at int, amount int, label string")
    groups = OrderedGroups.of(df, keys, ["at"])
    assert groups.chunks > 2
    chunked = (
        groups.running_total(col("amount"), "so_far", "total")
        .previous({"before": "label"})
        .where(col("at").between(0, 20) | col("at").between(280, 300))
        .numbered("place", "size")
        .following({"after": "at"})
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("at")
    sum_columns = F.sum("amount").over(ordered_window), F.sum("amount").over(
        partition_window
    )
    numbering_columns = row_number().over(ordered_window), F.count("*").over(
        partition_window
    )
    expected_df = (
        df.select("*", *sum_columns, lag("label").over(ordered_window))
        .where(col("at").between(0, 20) | col("at").between(280, 300))
        .select("*", *numbering_columns, lead("at").over(ordered_window))
    )
    assert collect_sorted_rows(chunked.rows) == collect_sorted_rows(expected_df)


def test_sellers_in_same_department_are_ranked_across_chunks(spread_spark):
    amounts = [Decimal(index % 37 - 5) for index in range(200)]
    sale = (date(2025, 1, 9), "Entregado", "Lima")
    rows = [(*sale, str(index), amount) for index, amount in enumerate(amounts)]
    schema = "fecha_orden date, estado string, departamento string, vendedor string, amount decimal"
    ranking = seller_ranking(make_df(spread_spark, rows, schema)).collect()
    assert len(ranking) == len(amounts)
    for row in ranking:
        assert row.seller_rank == 1 + sum(amount > row.amount for amount in amounts)
        assert row.share == pytest.approx(float(row.amount / sum(amounts)))


def test_exact_quantiles_use_nearest_rank_method(spread_spark):
    rng = random.Random(3)
    sizes = (1, 2, 10, 11, 400)
    groups = {size: sorted(rng.randint(0, size) for _ in range(size)) for size in sizes}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    result_df = exact_quantiles(
        make_df(spread_spark, rows, "key int, v int"), ["key"], "v", quantiles
    )
    assert set(collect_sorted_rows(result_df)) == {
        (size, size, *(values[math.ceil(q * size) - 1] for q in quantiles.values()))
        for size, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 150)
    edges = list(zip(chain, chain[1:])) + [(500, leaf) for leaf in range(400, 600)]
    edges += [(rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(45)]
    edges.append((7000, None))
    component_by_node = defaultdict(set)
    for a, b in edges[:-1]:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    }
    result = collect_sorted_rows(
        connected_components(make_df(spark, edges, "a int, b int"))
    )
    assert set(result) == expected and len(result) == len(expected)


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_apart_finds_every_pair_once(spark):
    rng = random.Random(5)
    texts = {
        (rng.choice("xy"), "".join(rng.choices("ab🎁", k=rng.randint(0, 5))))
        for _ in range(250)
    }
    pairs_df = find_pairs_one_edit_apart(
        make_df(spark, texts, "block string, text string"), "block", "text"
    )
    assert sorted((block, *sorted(pair)) for block, *pair in pairs_df.collect()) == [
        (block, a, b)
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and is_one_edit_apart(a, b)
    ]


@pytest.fixture(scope="module")
def shop(spark):
    rng = random.Random(6)
    basket_sizes = [rng.randint(1, 5) for _ in range(120)]
    basket_sizes += [rng.randint(9, 30) for _ in range(14)] + [40]
    transactions = [
        sorted(rng.sample(range(12 if size < 6 else 40), size)) for size in basket_sizes
    ]
    rows = [
        (f"b{index}", f"p{item:02d}")
        for index, items in enumerate(transactions)
        for item in items
    ]
    baskets = Baskets.of(make_df(spark, rows, "basket string, name string"), 5)
    product_ids = {row.item: int(row.name[1:]) for row in baskets.items.collect()}
    return baskets, product_ids, transactions


def count_frequent_itemsets(transactions, itemset_sizes) -> dict:
    counts = Counter(
        itemset
        for items in transactions
        for size in itemset_sizes
        for itemset in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= 5}


@pytest.mark.parametrize("block_size", [3, 8, 256])
def test_frequent_pairs_are_exact_for_any_block_size(shop, block_size):
    baskets, product_ids, transactions = shop
    pairs = frequent_pairs(baskets, block_size).collect()
    actual = {tuple(sorted((product_ids[a], product_ids[b]))): n for a, b, n in pairs}
    assert actual == count_frequent_itemsets(transactions, [2])


def test_frequent_itemsets_are_exact(shop):
    baskets, product_ids, transactions = shop
    itemsets = frequent_sets(baskets, 4).collect()
    actual = {tuple(sorted(map(product_ids.get, items))): n for items, n in itemsets}
    assert actual == count_frequent_itemsets(transactions, [2, 3, 4])
    assert any(len(itemset) == 4 for itemset in actual)
