"""Tests for incremental and full star schema loads and the underlying ``CommittedTable``."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    crash,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    write_feeds,
)
from tillhouse.feeds import Feeds
from tillhouse.incremental.arrivals import Arrivals
from tillhouse.plain_sql import expand_includes
from tillhouse.plans.gold import fact_rows
from tillhouse.publishing.star import (
    APPENDED,
    DIMENSION_KEYS,
    REPLACED,
    UNCHANGED,
    StarSchema,
)
from tillhouse.session import clone_session
from tillhouse.sources import committed_table
from tillhouse.sources.committed_table import CommittedTable
from tillhouse.sources.storage import materialize

ROWS_SCHEMA = "factura string, note string, received_at timestamp_ntz"


def day(day_of_month: int) -> datetime:
    return datetime(2025, 6, day_of_month, 0, 0, 0, 1)


def purchase(invoice: str | None, arrival_day: int, seller: str = "Ana") -> dict:
    """Build a synthetic purchase record for an open order."""
    order = {"estado": "1", "fecha_orden": "2025-06-14", "vendedor": seller}
    return {"factura": invoice, "received_at": day(arrival_day), **order}


def line(invoice: str | None, arrival_day: int, product: str = "Pan") -> dict:
    return {"factura": invoice, "received_at": day(arrival_day), "producto": product}


def land_feeds(
    spark, folder: Path, part: int, purchases: list[dict], lines: list[dict]
) -> Feeds:
    tables = {"store_purchases": purchases, "purchase_details": lines}
    return Feeds(spark, write_feeds(folder, tables, part))


def assert_matches_full_rebuild(star: StarSchema, feeds: Feeds) -> None:
    rebuilt_df = fact_rows(feeds.purchases, feeds.details)
    assert collect_sorted_rows(
        star.read(feeds.as_of).drop(*DIMENSION_KEYS)
    ) == collect_sorted_rows(rebuilt_df)


def test_incremental_load_appends_only_new_fact_rows(
    spread_spark, tmp_path, monkeypatch
):
    star = StarSchema(spread_spark, f"{tmp_path}/star")
    fact_dir = tmp_path / "star" / "fact"
    purchases = [
        *(purchase(invoice, 1) for invoice in ("HOT", "RESENT", "BOTH", "QUIET", None))
    ]
    purchases.append(purchase("NO LINE YET", 1, "Eva"))
    lines = [
        line(invoice, 2)
        for invoice in ("RESENT", "BOTH", "QUIET", None, *["HOT"] * 300)
    ]
    lines.append(line("NO PURCHASE YET", 2, "Sal"))
    feeds = land_feeds(spread_spark, tmp_path, 0, purchases, lines)
    assert star.load(feeds.purchases, feeds.details) == REPLACED
    initial_rows = collect_sorted_rows(star.fact())
    initial_mtimes = get_file_mtimes(fact_dir)

    # These purchases are no newer than the initial lines: each input has its own high-water mark.
    purchases = [
        purchase(invoice, 2)
        for invoice in ("RESENT", "BOTH", "NO PURCHASE YET", "NEW", None)
    ]
    lines = [
        line(invoice, 3)
        for invoice in ("BOTH", "NO LINE YET", "NEW", None, *["HOT"] * 100)
    ]
    feeds = land_feeds(spread_spark, tmp_path, 1, purchases, lines)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(committed_table, "write_note", crash)
        star.load(feeds.purchases, feeds.details)
    assert collect_sorted_rows(star.fact()) == initial_rows

    assert star.load(feeds.purchases, feeds.details) == APPENDED
    assert initial_mtimes.items() < get_file_mtimes(fact_dir).items()
    assert spread_spark.read.parquet(f"{fact_dir}/copy=0/load=1").count() == 107
    assert_matches_full_rebuild(star, feeds)

    mtimes = get_file_mtimes(tmp_path / "star")
    later_feeds = Feeds(spread_spark, str(tmp_path), "2025-07-01")
    assert star.load(later_feeds.purchases, later_feeds.details) == UNCHANGED
    assert get_file_mtimes(tmp_path / "star") == mtimes
    assert_matches_full_rebuild(star, later_feeds)


def test_backdated_row_rebuilds_fact_and_preserves_surrogate_keys(spark, tmp_path):
    star = StarSchema(spark, f"{tmp_path}/star")
    feeds = land_feeds(spark, tmp_path, 0, [purchase("A", 5, "Zoe")], [line("A", 5)])
    star.load(feeds.purchases, feeds.details)
    initial_snapshot = star.fact()

    feeds = land_feeds(spark, tmp_path, 1, [purchase("A", 4, "Ana")], [line("A", 6)])
    assert star.load(feeds.purchases, feeds.details) == REPLACED
    assert_matches_full_rebuild(star, feeds)
    sellers = star.read().select("vendedor", "seller_key").distinct()
    assert collect_sorted_rows(sellers) == [("Ana", 2), ("Zoe", 1)]
    assert initial_snapshot.count() == 1


@pytest.mark.parametrize(
    "now, only_grew",
    [
        ([("A", None, day(1)), ("B", "x", day(2)), ("C", "y", day(3))], True),
        ([("A", None, day(1)), ("B", "x", day(2)), ("C", "y", day(2))], False),
        ([("A", None, day(1)), ("B", "x", day(2)), ("C", "y", None)], False),
        ([("A", None, day(1)), ("B", "changed", day(2))], False),
        ([(None, "A", day(1)), ("B", "x", day(2))], False),
        ([("A", None, day(1)), ("B", "x", day(3))], False),
        ([], False),
    ],
    ids=[
        "later",
        "same time",
        "no time",
        "corrected",
        "value moved",
        "time moved",
        "emptied",
    ],
)
def test_only_newer_rows_count_as_append_only_changes(spread_spark, now, only_grew):
    previous_df = make_df(
        spread_spark, [("A", None, day(1)), ("B", "x", day(2))], ROWS_SCHEMA
    )
    previous_state = Arrivals.of(previous_df, ["factura", "note"], None).stock
    arrivals = Arrivals.of(
        make_df(spread_spark, now, ROWS_SCHEMA), ["factura", "note"], previous_state
    )
    assert arrivals.only_grew == only_grew


def test_change_detection_handles_empty_baseline_and_missing_timestamps(spark):
    def detect_changes(previous_df, current_df) -> Arrivals:
        return Arrivals.of(
            current_df, ["factura"], Arrivals.of(previous_df, ["factura"], None).stock
        )

    df = make_df(spark, [("A", None, day(1))], ROWS_SCHEMA)
    arrivals = detect_changes(df.limit(0), df)
    assert arrivals.only_grew
    assert collect_sorted_rows(
        arrivals.to_meet(arrivals, "factura", "new", materialize)
    ) == [("A", True)]
    no_timestamp_df = df.drop("received_at")
    assert detect_changes(no_timestamp_df, no_timestamp_df).only_grew
    assert not detect_changes(
        no_timestamp_df, no_timestamp_df.union(no_timestamp_df)
    ).only_grew


def test_committed_table_writes_atomically_and_retains_at_most_two_copies(
    spark, tmp_path, monkeypatch
):
    def read_ids(commit=None) -> list[int]:
        return sorted(row.id for row in table.read(commit).collect())

    table = CommittedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.append(spark.range(1), {})
    table.replace(spark.range(0), {})
    assert read_ids() == []
    table.append(spark.range(2), {"step": 1})
    append_commit = table.last_commit()

    with monkeypatch.context() as patched:
        patched.setattr(committed_table, "write_note", crash)
        for write in (table.append, table.replace):
            with pytest.raises(OSError):
                write(spark.range(90, 99), {"step": 2})
    assert read_ids() == [0, 1] and table.last_commit().note == {"step": 1}

    table.append(spark.range(2, 3), {})
    assert read_ids() == [0, 1, 2] and read_ids(append_commit) == [0, 1]
    for _ in range(2):
        table.replace(table.read().withColumn("id", col("id") + 10), {})
    assert read_ids() == [20, 21, 22]
    assert sorted(path.name for path in tmp_path.glob("copy=*/load=*")) == [
        "load=3",
        "load=4",
    ]

    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).select(col("id").cast("int")), {})
    with pytest.raises(ValueError, match="named load"):
        table.replace(spark.range(1).toDF("Load"), {})


def test_totals_push_down_date_filter_and_prune_unused_dimensions(
    spread_spark, awkward_dir, tmp_path
):
    star = StarSchema(spread_spark, str(tmp_path))
    feeds = Feeds(spread_spark, awkward_dir)
    star.load(feeds.purchases, feeds.details)
    aggregates = (
        "count(*) AS lines, CAST(coalesce(sum(unidades), 0) AS BIGINT) AS units"
    )
    aggregates += (
        ", CAST(coalesce(sum({{cents: subtotal}}), 0) AS DECIMAL(38, 2)) AS amount"
    )

    def assert_totals_match(totals, columns: str, condition: str) -> None:
        sql = f"SELECT {columns} {aggregates} FROM {{{{gold_fact}}}} WHERE {condition} GROUP BY ALL"
        totals = totals.withColumn("amount", col("amount").cast("decimal(38,2)"))
        assert_matches_sql(totals, expand_includes(sql), awkward_dir)

    totals = star.totals(["categoria", "year", "estado"], until="2025-01-31")
    columns = "categoria, CAST(year(fecha_orden) AS INTEGER) AS year, estado,"
    assert_totals_match(totals, columns, "fecha_orden <= DATE '2025-01-31'")
    plan = get_physical_plan(totals)
    assert "LessThanOrEqual(date_key,20250131)" in plan and totals.count() > 1
    assert "customer_key" not in plan and "seller_key" not in plan
    assert_totals_match(
        star.totals(["vendedor", "tipo_cliente"]), "vendedor, tipo_cliente,", "true"
    )
    assert_totals_match(
        star.totals([], since="2024-03-05"), "", "fecha_orden >= DATE '2024-03-05'"
    )
    assert_totals_match(
        star.totals([], since="9999-01-01"), "", "fecha_orden >= DATE '9999-01-01'"
    )
    with pytest.raises(ValueError, match="no columns .'colour'."):
        star.totals(["colour"])


def test_compaction_clusters_by_date_and_preserves_rows(
    spread_spark, tmp_path, monkeypatch
):
    def read_date_keys_per_file(pattern: str) -> list[list[int]]:
        tables = (
            pq.ParquetFile(path).read()
            for path in tmp_path.glob(f"star/fact/{pattern}")
        )
        return sorted(table["date_key"].to_pylist() for table in tables if len(table))

    star = StarSchema(spread_spark, f"{tmp_path}/star")
    for part in (0, 1):
        order_dates = {f"{part}-{n}": f"2025-05-{n + 1:02d}" for n in range(20)}
        purchases = [
            purchase(invoice, part + 1) | {"fecha_orden": order_date}
            for invoice, order_date in order_dates.items()
        ]
        invoices = enumerate([*order_dates, *[f"{part}-7"] * 100])
        lines = [
            line(invoice, part + 1) | {"detalle_id": str(n)} for n, invoice in invoices
        ]
        feeds = land_feeds(spread_spark, tmp_path, part, purchases, lines)
        star.load(feeds.purchases, feeds.details)
    assert all(
        keys == sorted(keys) for keys in read_date_keys_per_file("copy=0/*/*.parquet")
    )

    expected_rows = collect_sorted_rows(star.fact())
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(committed_table, "write_note", crash)
        star.consolidate()
    assert collect_sorted_rows(star.fact()) == expected_rows
    star.consolidate()
    assert collect_sorted_rows(star.fact()) == expected_rows
    keys_per_file = read_date_keys_per_file("copy=1/load=2/*.parquet")
    assert (
        all(keys == sorted(keys) for keys in keys_per_file)
        and max(map(len, keys_per_file)) < 100
    )
    assert all(keys[-1] <= next_keys[0] for keys, next_keys in pairwise(keys_per_file))
    assert star.load(feeds.purchases, feeds.details) == UNCHANGED


def test_product_join_avoids_shuffling_hot_keys(spark, tmp_path):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "8k",
    }
    session = clone_session(spark, settings)
    # Synthetic skew: too many unique products to broadcast, plus two hot keys on nearly all lines.
    products = [sha256(str(n).encode()).hexdigest() for n in range(400)] + [
        "Pan",
        None,
    ] * 4000
    lines = [
        line(f"F{n % 9}", 1, product) | {"detalle_id": str(n)}
        for n, product in enumerate(products)
    ]
    lines += [line("NO PURCHASE", 1, "Sal"), line(None, 1, "Sal")]
    feeds = land_feeds(
        session, tmp_path, 0, [purchase(f"F{n}", 1) for n in range(9)], lines
    )
    star = StarSchema(session, f"{tmp_path}/star")
    star.load(feeds.purchases, feeds.details)
    assert_matches_full_rebuild(star, feeds)
    assert star.dimension("product").read().count() == 402
    assert count_shuffled_rows(star.read()) < len(lines) / 4
