"""Incremental loads produce the same result regardless of batching, replays or failures."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.awkward_feeds import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crash,
    get_file_mtimes,
    collect_sorted_rows,
    count_shuffled_rows,
    write_feeds,
)
from tillhouse.feeds import Feeds
from tillhouse.incremental import file_ingest, jobs
from tillhouse.incremental.backfill import MONTH_COLUMN, MonthlyFact
from tillhouse.incremental.deliveries import DeliveryTracker
from tillhouse.incremental.file_ingest import DetailLoader
from tillhouse.incremental.merge import FactStore
from tillhouse.operators.skipping import build_key_filter
from tillhouse.plain_sql import load_statement
from tillhouse.quality import jobs as quality
from tillhouse.schema import LOAD_TIME
from tillhouse.session import clone_session
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.landing import DETAIL_FILES
from tillhouse.sources.storage import materialize, read_table


def test_merge_handles_out_of_order_changes_and_retries(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feeds = Feeds(spark, awkward_dir)
    changes = materialize(feeds.changes)
    details = materialize(feeds.details)
    late, early = (changes.where(f"changed_at {op} '2025-03-10'") for op in (">=", "<"))
    store = FactStore(spark, str(tmp_path))
    store.reset(feeds.latest_purchases, details)

    def crash_unless_fact_table(table, *args, patch=KeyedTable.patch, **kwargs):
        (patch if table == store.table else crash)(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "patch", crash_unless_fact_table)
        store.merge(late, details)
    store.merge(late, details)
    store.merge(early, details)
    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(changes, details)

    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(
        store.purchases.read(), load_statement("purchases_upsert"), awkward_dir
    )
    assert_matches_sql(store.read(), load_statement("gold_merge_changes"), awkward_dir)


def test_backfill_rewrites_only_partitions_with_late_rows(spark, tmp_path):
    early = datetime(2025, 5, 31, 23, 59)
    late = datetime(2025, 6, 1)
    orders = [
        {"factura": "A", "fecha_orden": "2025-01-05", "received_at": early},
        {"factura": "B", "fecha_orden": "2025-02-05", "received_at": early},
        {"factura": "C", "fecha_orden": None, "received_at": late},
        {"factura": "D", "fecha_orden": "2025-04-05", "received_at": late},
    ]
    arrivals = [("A", early), ("B", early), ("B", late), ("C", early), ("E", late)]
    lines = [
        {"factura": invoice, "received_at": received_at}
        for invoice, received_at in arrivals
    ]
    tables = {"store_purchases": orders, "purchase_details": lines}
    data_dir = write_feeds(tmp_path / "feeds", tables)
    feeds = Feeds(spark, data_dir)
    path = tmp_path / "gold_fact_by_month"
    on_time = "received_at < '2025-06-01'"
    fact = MonthlyFact(spark, str(path))
    fact.reset(feeds.purchases.where(on_time), feeds.details.where(on_time))
    january_mtimes = get_file_mtimes(path / "order_month=2025-01")

    def run() -> list[tuple]:
        return collect_sorted_rows(
            jobs.gold_month_backfill(spark, data_dir, str(tmp_path))
        )

    assert run() == [
        ("2025-01", 1, 1, False),
        ("2025-02", 1, 2, True),
        ("sin_fecha", 0, 1, True),
    ]
    assert run() == [
        ("2025-01", 1, 1, False),
        ("2025-02", 2, 2, False),
        ("sin_fecha", 1, 1, False),
    ]
    assert (
        january_mtimes
        and get_file_mtimes(path / "order_month=2025-01") == january_mtimes
    )
    stored_df = read_table(spark, str(path)).drop(LOAD_TIME, MONTH_COLUMN)
    assert_matches_sql(stored_df, load_statement("gold_fact"), data_dir)


def test_resumed_backfill_processes_only_new_files(spark, tmp_path):
    early = datetime(2025, 5, 31)
    late = datetime(2025, 6, 2)
    orders = [
        {"factura": "A", "fecha_orden": "2025-01-05", "received_at": early},
        {"factura": "B", "fecha_orden": "2025-02-05", "received_at": late},
    ]
    lines = [{"factura": invoice, "received_at": early} for invoice in "AB"]
    tables = {"store_purchases": orders, "purchase_details": lines}
    data_dir = write_feeds(tmp_path / "feeds", tables)
    jobs.gold_month_backfill(spark, data_dir, str(tmp_path))
    february_dir = tmp_path / "gold_fact_by_month" / "order_month=2025-02"
    mtimes_before = get_file_mtimes(february_dir)

    write_feeds(tmp_path / "feeds", {"purchase_details": lines[:1]}, part=1)
    report = collect_sorted_rows(
        jobs.gold_month_backfill(spark, data_dir, str(tmp_path))
    )
    assert report == [("2025-01", 1, 2, True), ("2025-02", 1, 1, False)]
    assert mtimes_before and get_file_mtimes(february_dir) == mtimes_before


@pytest.mark.parametrize("name", ["purchases_upsert", "gold_merge_changes"])
def test_merge_job_resumes_from_existing_output(spark, awkward_dir, tmp_path, name):
    job = getattr(jobs, name)
    tables = make_edge_case_tables()
    changes = tables["purchase_changes"]
    output = tmp_path / "tables"
    data_dir = write_feeds(
        tmp_path / "feeds", {**tables, "purchase_changes": changes[::2]}
    )
    job(spark, data_dir, str(output), batches=1)
    first_mtimes = get_file_mtimes(output)

    write_feeds(tmp_path / "feeds", {"purchase_changes": changes[1::2]}, part=1)
    assert_matches_sql(
        job(spark, data_dir, str(output), batches=3), load_statement(name), awkward_dir
    )
    second_mtimes = get_file_mtimes(output)
    assert first_mtimes.items() < second_mtimes.items()
    assert all(
        "-patch-" in str(path) for path in second_mtimes.keys() - first_mtimes.keys()
    )

    job(spark, data_dir, str(output), batches=1)
    assert get_file_mtimes(output) == second_mtimes


def test_files_load_exactly_once_after_crash_or_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    texts = Feeds(spark, awkward_dir).texts(DETAIL_FILES)
    loader = DetailLoader(spark, str(tmp_path))
    loader.load(texts.where("received_at < '2025-01-13'"))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(file_ingest, "create_marker", crash)
        loader.load(texts.where("received_at < '2025-01-20'"))
    loader.load(texts)
    mtimes_before = get_file_mtimes(tmp_path)
    loader.load(texts)

    assert get_file_mtimes(tmp_path) == mtimes_before
    manifest = loader.manifest().drop("digest")
    assert_matches_sql(manifest, load_statement("incremental_file_ingest"), awkward_dir)
    loaded_count = manifest.agg(F.sum("rows_loaded")).first()[0]
    assert loader.bronze().count() == loaded_count
    assert read_table(spark, f"{tmp_path}/bronze_details").count() == loaded_count


def test_valid_and_quarantined_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    feeds = Feeds(spark, awkward_dir)
    for name, job, raw_df in [
        ("purchases", quality.purchases_quarantine, feeds.raw_purchases),
        ("details", quality.details_quarantine, feeds.raw_details),
    ]:
        quarantined_count = job(spark, awkward_dir, str(tmp_path)).count()
        valid_count = read_table(spark, f"{tmp_path}/valid_{name}").count()
        assert valid_count > 0 and valid_count + quarantined_count == raw_df.count()


@pytest.mark.parametrize("name", ["purchases_upsert", "gold_merge_changes"])
def test_resumed_merge_ingests_new_rows_from_all_feeds(
    spark, awkward_dir, tmp_path, name
):
    job = getattr(jobs, name)
    output = str(tmp_path / "tables")
    for part in range(2):
        delivery = {
            table: rows[part::2] for table, rows in make_edge_case_tables().items()
        }
        data_dir = write_feeds(tmp_path / "feeds", delivery, part)
        result = job(spark, data_dir, output, batches=1)
    assert_matches_sql(result, load_statement(name), awkward_dir)


def test_merge_skips_already_processed_feed_files(spark, tmp_path):
    first = {
        "store_purchases": [{"factura": "A"}],
        "purchase_details": [{"factura": "B"}],
    }
    data_dir = write_feeds(tmp_path / "feeds", first, 1)
    output = str(tmp_path / "tables")
    assert jobs.gold_merge_changes(spark, data_dir, output).count() == 0

    # Corrupt the processed files so that any attempt to scan them fails.
    for file in (tmp_path / "feeds").glob("*/1.parquet"):
        file.write_bytes(b"x" * file.stat().st_size)
    second = {
        "store_purchases": [{"factura": "B"}],
        "purchase_details": [{"factura": "A"}] * 2,
    }
    write_feeds(tmp_path / "feeds", second, 0)
    fact = jobs.gold_merge_changes(spark, data_dir, output).select("factura")
    assert collect_sorted_rows(fact) == [("A",), ("A",), ("B",)]

    (tmp_path / "feeds/purchase_details.parquet/1.parquet").write_bytes(
        b"longer or shorter"
    )
    with pytest.raises(ValueError, match="has changed"):
        jobs.gold_merge_changes(spark, data_dir, output)


@pytest.mark.parametrize("name", ["purchases_upsert", "gold_merge_changes"])
def test_resumed_merge_with_later_as_of_matches_full_rebuild(
    spark, awkward_dir, tmp_path, name
):
    job = getattr(jobs, name)
    initial_rows = collect_sorted_rows(
        job(spark, awkward_dir, str(tmp_path), batches=1).select("grupo_dias_abierto")
    )
    resumed_df = job(spark, awkward_dir, str(tmp_path), as_of="2025-08-01", batches=1)
    assert collect_sorted_rows(resumed_df.select("grupo_dias_abierto")) != initial_rows
    assert_matches_sql(
        resumed_df,
        load_statement(name).replace("2025-06-16", "2025-08-01"),
        awkward_dir,
    )


def test_small_merge_skips_files_without_changed_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [{"factura": f"F1-{number * 7919 % 6000:04d}"} for number in range(6000)]
    tables = {"store_purchases": rows, "purchase_details": rows * 2}
    output = tmp_path / "tables"
    data_dir = write_feeds(tmp_path / "feeds", tables)
    jobs.gold_merge_changes(session, data_dir, str(output), batches=1)

    # Corrupt the first pages of files with no changed invoices so that scanning them fails.
    changed_keys = [f"F1-{number:04d}" for number in (*range(5), *range(5995, 6000))]
    data_files = [
        *output.glob("*/lines/*/*.parquet"),
        *output.glob("*/purchases/*/*.parquet"),
    ]
    corrupted_files = []
    for path in data_files:
        if not set(pq.ParquetFile(path).read()["factura"].to_pylist()) & set(
            changed_keys
        ):
            corrupted_files.append(path)
            path.write_bytes(bytes(500) + path.read_bytes()[500:])
    assert len(corrupted_files) >= 0.8 * len(data_files) > 0

    change = {
        "change_id": 1,
        "change_type": "U",
        "changed_at": datetime(2025, 6, 1),
        "estado": "4",
    }
    delivery = {
        "purchase_changes": [
            {"factura": invoice, **change} for invoice in changed_keys[::2]
        ],
        "store_purchases": [
            {"factura": invoice, "venta_id": "7"} for invoice in changed_keys[1::2]
        ],
        "purchase_details": [{"factura": changed_keys[0]}],
    }
    write_feeds(tmp_path / "feeds", delivery, part=1)
    fact = jobs.gold_merge_changes(session, data_dir, str(output), batches=1)
    assert_matches_sql(fact, load_statement("gold_merge_changes"), data_dir)


def test_file_arriving_mid_run_is_deferred_to_next_run(spark, tmp_path):
    def write_delivery(part: int) -> DeliveryTracker:
        data_dir = write_feeds(
            tmp_path, {"purchase_details": [{"factura": str(part)}]}, part
        )
        return DeliveryTracker(
            Feeds(spark, data_dir), ["purchase_details"], f"{tmp_path}/ledger"
        )

    write_delivery(0).record()
    tracker, _ = write_delivery(1), write_delivery(2)
    assert collect_sorted_rows(tracker.new.details.select("factura")) == [("1",)]
    assert collect_sorted_rows(
        tracker.so_far("purchase_details").details.select("factura")
    ) == [("0",), ("1",)]


def test_large_patch_avoids_shuffling_unchanged_rows(spread_spark, tmp_path):
    session = clone_session(spread_spark, {"spark.sql.adaptive.enabled": "false"})
    df = session.range(20_000).selectExpr("CAST(id % 5000 AS STRING) AS key", "id")
    updates_df = df.where("id < 5000 AND id % 50 = 0").withColumn(
        "id", lit(-1).cast("long")
    )
    candidates_df = build_key_filter(updates_df, "key", materialize)(df)
    assert (
        candidates_df.where("id % 50 = 0").count() == 400
        and candidates_df.count() < 500
    )

    table = KeyedTable(session, str(tmp_path), "key")
    table.replace(df)
    table.patch(updates_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        df.where("id % 50 != 0").union(updates_df)
    )
    assert count_shuffled_rows(table.read()) < 2000
