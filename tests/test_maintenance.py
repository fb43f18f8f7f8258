"""Tests for compaction and erasure, including recovery from a failure at any step.

All names and document numbers are synthetic.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.awkward_feeds import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crash,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    write_feeds,
)
from tillhouse.feeds import Feeds
from tillhouse.functions.text import normalize_code
from tillhouse.incremental.deliveries import DeliveryTracker
from tillhouse.maintenance import compaction, jobs
from tillhouse.maintenance.erasure import BRONZE, GOLD, SILVER, TABLES, ErasableLayers
from tillhouse.maintenance.file_ranges import FileRangeIndex
from tillhouse.plain_sql import load_statement
from tillhouse.plans.gold import fact_rows
from tillhouse.plans.silver import clean_purchases
from tillhouse.schema import DEFAULT_AS_OF
from tillhouse.sources import storage
from tillhouse.sources.monthly_table import (
    MONTH,
    MonthlyTable,
    RewriteError,
    batch_months,
)

MAX_ROWS_PER_FILE = 25
CUTOFF = "2025-05-20 12:00"


def assert_compact(table_dir: Path, max_rows: int) -> None:
    """Check each partition's rows per file, file count and key ranges without using Spark."""
    for month_dir in table_dir.glob(f"{MONTH}=*"):
        files = [
            pq.ParquetFile(path).read().to_pylist()
            for path in month_dir.glob("*.parquet")
        ]
        rows = [row for file in files for row in file]
        assert {f"{MONTH}={row['received_at']:%Y-%m}" for row in rows} == {
            month_dir.name
        }
        assert max(map(len, files)) <= max_rows
        assert len(files) <= math.ceil(2 * len(rows) / max_rows)
        invoices = (
            [r["factura"] for r in file if r["factura"] is not None] for file in files
        )
        keys = [
            [invoice.strip(" ").upper() for invoice in file]
            for file in invoices
            if file
        ]
        assert all(file == sorted(file) for file in keys)
        ranges = sorted((file[0], file[-1]) for file in keys)
        assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def list_data_files(table_dir: Path) -> list[Path]:
    """Return the table's data files, including hidden files but excluding the index."""
    return [path for path in table_dir.rglob("*.parquet") if "_index" not in path.parts]


def assert_matches_feed(spark, output: Path, data_dir: str) -> None:
    stored_df = MonthlyTable(spark, f"{output}/stored_details").read().drop(MONTH)
    assert_matches_sql(stored_df, load_statement("compact_details"), data_dir)


def copy_half_and_crash(
    rows, path, partition_by, overwrite=storage.overwrite_partitions
):
    """Simulate a crash during a partition overwrite: old files deleted, new files incomplete."""
    overwrite(rows.limit(1), path, partition_by)
    crash()


def crash_at_marker(step: str):
    def create_marker_or_crash(spark, path, create_marker=storage.create_marker):
        (crash if path.endswith(step) else create_marker)(spark, path)

    return create_marker_or_crash


REWRITE_CRASHES = {
    "before the check": (MonthlyTable, "_compare", crash),
    "after the check": (storage, "create_marker", crash_at_marker("checked")),
    "during the copy": (storage, "overwrite_partitions", copy_half_and_crash),
    "after the copy": (storage, "create_marker", crash_at_marker("copied")),
}


def test_compacted_files_are_bounded_clustered_and_reported(
    spread_spark, awkward_dir, tmp_path
):
    result = jobs.compact_details(
        spread_spark, awkward_dir, str(tmp_path), MAX_ROWS_PER_FILE
    )
    table_dir = tmp_path / "stored_details"
    assert_matches_feed(spread_spark, tmp_path, awkward_dir)
    assert_compact(table_dir, MAX_ROWS_PER_FILE)

    row_counts = {
        f"file:{path}": pq.read_metadata(path).num_rows
        for path in list_data_files(table_dir)
    }
    assert Counter(row.data_file for row in result.collect()) == row_counts
    hot_key_df = result.where("factura = 'F0-0' AND month(received_at) = 3")
    assert (
        hot_key_df.select("data_file").distinct().count()
        >= hot_key_df.count() / MAX_ROWS_PER_FILE
        > 4
    )
    report = spread_spark.read.parquet(f"{tmp_path}/compaction_report").toPandas()
    days = {row["received_at"].date() for row in result.collect()}
    assert (report.files_before.sum(), report.files_after.sum()) == (
        len(days),
        len(row_counts),
    )
    assert report.bytes_after.sum() == sum(
        path.stat().st_size for path in list_data_files(table_dir)
    )


def test_compaction_rerun_scans_only_partitions_with_new_files(spark, tmp_path):
    def make_lines(month: int) -> list[dict]:
        return [
            {"factura": f"F{d}", "received_at": datetime(2025, month, d)}
            for d in (1, 2, 3)
        ]

    output = tmp_path / "tables"
    data_dir = write_feeds(
        tmp_path / "feeds", {"purchase_details": make_lines(1) + make_lines(2)}
    )
    jobs.compact_details(spark, data_dir, str(output))
    # Corrupt the January partition so that any attempt to scan it fails.
    (january_file,) = output.glob(f"stored_details/{MONTH}=2025-01/*.parquet")
    january_file.write_bytes(b"x" * january_file.stat().st_size)
    mtimes_before = get_file_mtimes(output / "stored_details")
    jobs.compact_details(spark, data_dir, str(output))
    assert get_file_mtimes(output / "stored_details") == mtimes_before

    write_feeds(tmp_path / "feeds", {"purchase_details": make_lines(2)}, part=1)
    jobs.compact_details(spark, data_dir, str(output))
    report = spark.read.parquet(f"{output}/compaction_report").drop(
        "bytes_before", "bytes_after"
    )
    assert collect_sorted_rows(report) == [
        ("2025-01", False, 1, 1),
        ("2025-02", True, 4, 1),
    ]
    assert get_file_mtimes(output)[january_file] == mtimes_before[january_file]


def test_key_lookup_scans_only_matching_compacted_file_and_new_files(spark, tmp_path):
    def make_lines(*invoices: str):
        rows = ((invoice, datetime(2025, 1, 1)) for invoice in invoices)
        return make_df(spark, rows, "factura string, received_at timestamp_ntz")

    table = MonthlyTable(spark, str(tmp_path))
    key = normalize_code(col("factura"))
    table.create(
        make_lines(*(f"{prefix}{n:02d}" for n in range(50) for prefix in ("F", " f")))
    )
    assert FileRangeIndex(table, key).rows_with(["F30"]).count() == 2
    compaction.compact(table, key, MAX_ROWS_PER_FILE)
    # Corrupt every file without the invoice so that scanning any of them fails.
    files = {
        p: pq.ParquetFile(p).read()["factura"]
        for p in tmp_path.glob(f"{MONTH}=*/*.parquet")
    }
    unmatched_files = [
        path for path, invoices in files.items() if "F30" not in invoices.to_pylist()
    ]
    for path in unmatched_files:
        path.write_bytes(b"x" * path.stat().st_size)
    table.stage_load(make_lines("f30 ", "F31"), 0)
    table.reveal_load(0)
    result = FileRangeIndex(table, key).rows_with(["F30", "G1"]).select("factura")
    assert len(unmatched_files) == 3 and collect_sorted_rows(result) == [
        (" f30",),
        ("F30",),
        ("f30 ",),
    ]


def test_compaction_splits_duplicate_rows_across_ranges(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    rows = [("F0", datetime(2025, 1, 1))] * 600 + [(None, datetime(2025, 1, 2))] * 200
    table.create(make_df(spark, rows, "factura string, received_at timestamp_ntz"))
    compaction.compact(table, col("factura"), MAX_ROWS_PER_FILE)
    assert_compact(tmp_path, MAX_ROWS_PER_FILE)
    assert (
        len({path.name[:10] for path in list_data_files(tmp_path)})
        >= 800 / MAX_ROWS_PER_FILE
    )
    assert Counter(row[:2] for row in table.read().collect()) == Counter(rows)


def test_each_compaction_task_writes_one_file_for_one_month(
    spark, tmp_path, monkeypatch
):
    def spy_on_rewrite(table, months, rows, rewrite=MonthlyTable.rewrite, **kwargs):
        tasks.extend(
            rows.groupBy(spark_partition_id().alias("task"), MONTH).count().collect()
        )
        rewrite(table, months, rows, **kwargs)

    sizes = {**dict.fromkeys(range(1, 12), 20), 12: 90}
    rows = [
        (f"F{n}", datetime(2024, month, 1))
        for month in sizes
        for n in range(sizes[month])
    ]
    table = MonthlyTable(spark, str(tmp_path))
    tasks = []
    table.create(make_df(spark, rows, "factura string, received_at timestamp_ntz"))
    monkeypatch.setattr(MonthlyTable, "rewrite", spy_on_rewrite)
    compaction.compact(table, col("factura"), MAX_ROWS_PER_FILE)
    assert len({row.task for row in tasks}) == len(tasks) == 15
    assert max(row["count"] for row in tasks) <= MAX_ROWS_PER_FILE
    assert_compact(tmp_path, MAX_ROWS_PER_FILE)
    assert Counter(row[:2] for row in table.read().collect()) == Counter(rows)


@pytest.mark.parametrize(
    "step", [*REWRITE_CRASHES, "before the ledger", "while files move"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step
):
    def move_and_crash(*args, move=storage.move_files):
        move(*args)
        crash()

    crashes = {
        **REWRITE_CRASHES,
        "before the ledger": (DeliveryTracker, "record", crash),
        "while files move": (storage, "move_files", move_and_crash),
    }
    lines = make_edge_case_tables()["purchase_details"]
    output = tmp_path / "tables"
    data_dir = write_feeds(tmp_path / "feeds", {"purchase_details": lines[:200]})
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(*crashes[step])
        jobs.compact_details(spark, data_dir, str(output), 100)
    if step in REWRITE_CRASHES:
        assert_matches_feed(spark, output, data_dir)

    write_feeds(tmp_path / "feeds", {"purchase_details": lines[200:400]}, part=1)
    jobs.compact_details(spark, data_dir, str(output), 100)
    assert_matches_feed(spark, output, data_dir)
    assert_compact(output / "stored_details", 100)
    files = list_data_files(output / "stored_details")
    assert sum(pq.read_metadata(path).num_rows for path in files) == 400


@pytest.mark.parametrize(
    "harm",
    [
        lambda rows: rows.distinct(),
        lambda rows: rows.union(rows.limit(1)),
        lambda rows: rows.withColumns({"a": col("b"), "b": col("a")}),
    ],
    ids=["a lost repeat", "an added row", "a moved null"],
)
def test_rewrite_rejects_modified_rows(spark, tmp_path, harm):
    table = MonthlyTable(spark, str(tmp_path))
    rows = [("x", None, datetime(2025, 1, 1))] * 2
    table.create(make_df(spark, rows, "a string, b string, received_at timestamp_ntz"))
    mtimes_before = get_file_mtimes(tmp_path / f"{MONTH}=2025-01")
    with pytest.raises(RewriteError, match="2025-01"):
        table.rewrite(["2025-01"], harm(table.read()))
    assert get_file_mtimes(tmp_path / f"{MONTH}=2025-01") == mtimes_before
    assert collect_sorted_rows(table.read().drop(MONTH)) == rows


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory) -> str:
    def make_order(invoice: str, code: str, name: str, timestamp: str) -> dict:
        names = {"nombres": name, "apellidos": name, "nota": name}
        received_at = datetime.fromisoformat(timestamp)
        return {
            "factura": invoice,
            "cliente_code": code,
            "received_at": received_at,
            **names,
        }

    in_store = [
        make_order("A", "7-99990001", "olvido", "2024-01-05"),
        make_order("B", "8-11110002", "vuelve", "2024-01-05"),
        make_order("B", "x-99990003", "olvido", "2024-06-15 23:59:59.999999"),
        make_order("C", "x-11110004", "justo", "2024-06-16"),
        make_order("D", "8-11110002", "vuelve", "2024-03-01"),
    ]
    online = [
        make_order("no lines", " +7.0-99990005-z", "olvido", "2024-02-01"),
        make_order("E", "8", "vuelve", "2024-06-16") | {"estado": 4},
    ]
    lines = [{"factura": invoice} for invoice in "A" * 300 + "BCDE"]
    tables = {
        "store_purchases": in_store,
        "online_purchases": online,
        "purchase_details": lines,
    }
    return write_feeds(tmp_path_factory.mktemp("people"), tables)


def assert_erased(spark, output: Path) -> None:
    """Assert that no Parquet file (even hidden) has erased values and each row is logged once."""
    contents = repr(
        [pq.ParquetFile(path).read().to_pylist() for path in output.rglob("*.parquet")]
    )
    assert "olvido" not in contents.lower() and "9999000" not in contents
    assert all(
        value in contents
        for value in ("Vuelve Vuelve", "11110002", "justo", "11110004")
    )
    entries = ErasableLayers(spark, f"{output}/erasable").read_log().drop("rewrite")
    expected = {
        (datetime(2024, 6, 16), n, name) for n, name in zip((3, 3, 301), TABLES)
    }
    assert Counter(collect_sorted_rows(entries)) == Counter(expected)


def test_erasure_removes_all_pii_copies_and_is_idempotent(spark, people_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    jobs.expired_customer_erasure(
        session, people_dir, str(tmp_path), cutoff="2023-01-01"
    )
    march_mtimes = get_file_mtimes(tmp_path / "erasable" / GOLD / f"{MONTH}=2024-03")

    fact = jobs.expired_customer_erasure(session, people_dir, str(tmp_path))
    result = fact.select(
        "factura", "cliente_id", "num_documento", "nombre_cliente", "erased"
    )
    assert Counter(collect_sorted_rows(result)) == {
        ("A", 7, None, "", True): 300,
        ("B", 8, "11110002", "Vuelve Vuelve", False): 1,
        ("B", None, None, "", True): 1,
        ("C", None, "11110004", "Justo Justo", False): 1,
        ("D", 8, "11110002", "Vuelve Vuelve", False): 1,
        ("E", 8, None, "Vuelve Vuelve", False): 1,
    }
    assert_erased(session, tmp_path)
    mtimes_after_erasure = get_file_mtimes(tmp_path)
    assert march_mtimes and march_mtimes.items() <= mtimes_after_erasure.items()
    jobs.expired_customer_erasure(session, people_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_after_erasure


@pytest.mark.parametrize(
    "step, table", list(zip(REWRITE_CRASHES, (SILVER, BRONZE, GOLD, SILVER)))
)
def test_rerun_completes_interrupted_erasure(
    spark, people_dir, tmp_path, monkeypatch, step, table
):
    def rewrite_or_crash(self, *args, rewrite=MonthlyTable.rewrite, **kwargs):
        if self.path.endswith(table):
            patched.setattr(*REWRITE_CRASHES[step])
        rewrite(self, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(MonthlyTable, "rewrite", rewrite_or_crash)
        jobs.expired_customer_erasure(spark, people_dir, str(tmp_path))
    layers = ErasableLayers(spark, f"{tmp_path}/erasable")
    assert [layers.table(name).read().count() for name in TABLES] == [7, 7, 305]
    fact = jobs.expired_customer_erasure(spark, people_dir, str(tmp_path))
    assert_matches_sql(fact, load_statement("expired_customer_erasure"), people_dir)
    assert_erased(spark, tmp_path)

    # PII in the failed run's staged copy must not remain after those customers are later erased.
    layers.erase("2025-01-01")
    contents = repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.rglob("*.parquet")
        ]
    )
    assert "vuelve" not in contents.lower() and "1111000" not in contents


def test_layers_match_rebuild_from_erased_bronze(spread_spark, awkward_dir, tmp_path):
    fact = jobs.expired_customer_erasure(
        spread_spark, awkward_dir, str(tmp_path), CUTOFF
    )
    assert fact.where("erased AND cliente_id IS NOT NULL").count() > 0
    layers = ErasableLayers(spread_spark, f"{tmp_path}/erasable")
    bronze, silver, gold = (layers.table(name).read().drop(MONTH) for name in TABLES)
    erased_bronze_sql = load_statement("erased_bronze").replace("2024-06-16", CUTOFF)
    assert_matches_sql(bronze, erased_bronze_sql, awkward_dir)
    rebuilt_silver = clean_purchases(bronze, DEFAULT_AS_OF)
    rebuilt_gold = fact_rows(rebuilt_silver, Feeds(spread_spark, awkward_dir).details)
    for stored_df, rebuilt_df in ((silver, rebuilt_silver), (gold, rebuilt_gold)):
        assert repr(collect_sorted_rows(stored_df.select(*rebuilt_df.columns))) == repr(
            collect_sorted_rows(rebuilt_df)
        )


def test_incremental_erasure_retains_returning_customers_and_never_restores_pii(
    spark, tmp_path
):
    def make_order(invoice: str, customer_id: int, received_at: datetime) -> dict:
        customer_fields = {"cliente_code": f"{customer_id}-1", "nombres": "ana"}
        return {"factura": invoice, "received_at": received_at, **customer_fields}

    def run(
        part: int, orders: list[dict], invoices: str, cutoff: str, **kwargs
    ) -> list[tuple]:
        tables = {
            "store_purchases": orders,
            "purchase_details": [{"factura": i} for i in invoices],
        }
        data_dir = write_feeds(tmp_path / "feeds", tables, part)
        output = f"{tmp_path}/tables"
        fact = jobs.expired_customer_erasure(spark, data_dir, output, cutoff, **kwargs)
        return collect_sorted_rows(fact.select("factura", "nombre_cliente", "erased"))

    initial_orders = [
        make_order("A", 7, datetime(2024, 1, 1)),
        make_order("B", 8, datetime(2024, 7, 1)),
    ]
    erased_row = ("A", "", True)
    retained_row = ("B", "Ana", False)
    assert run(0, initial_orders, "ABC", "2024-06-16") == [erased_row, retained_row]
    result = run(1, [make_order("C", 8, datetime(2025, 2, 1))], "AC", "2025-01-01")
    assert result == [erased_row, erased_row, retained_row, *[("C", "Ana", False)] * 2]
    with pytest.raises(ValueError, match="was begun with"):
        run(2, [], "", "2025-01-01", as_of="2025-07-01")


def test_erasure_fails_on_orphaned_staging_directory(spark, people_dir, tmp_path):
    jobs.expired_customer_erasure(spark, people_dir, str(tmp_path), "2023-01-01")
    (tmp_path / "erasable" / GOLD / ".spark-staging-1").mkdir()
    with pytest.raises(OSError, match="spark-staging-1"):
        jobs.expired_customer_erasure(spark, people_dir, str(tmp_path), "2023-01-01")


@pytest.mark.parametrize("cutoff", ["16/06/2024", "2024-06-16 00:00+02:00", None])
def test_invalid_cutoff_fails_before_writing(spark, people_dir, tmp_path, cutoff):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        jobs.expired_customer_erasure(spark, people_dir, str(tmp_path), cutoff)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("table", [SILVER, GOLD])
def test_interrupted_erasure_completes_even_if_customer_returns(
    spark, tmp_path, monkeypatch, table
):
    def write_delivery(part: int, invoice: str, received_at: datetime) -> str:
        order = {
            "factura": invoice,
            "cliente_code": "7-1",
            "nombres": "ana",
            "received_at": received_at,
        }
        lines = [{"factura": "OLD"}, {"factura": "NEW"}]
        return write_feeds(
            tmp_path, {"store_purchases": [order], "purchase_details": lines}, part
        )

    def rewrite_or_crash(self, *args, rewrite=MonthlyTable.rewrite, **kwargs):
        (crash if self.path.endswith(table) else rewrite)(self, *args, **kwargs)

    output = f"{tmp_path}/tables"
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(MonthlyTable, "rewrite", rewrite_or_crash)
        jobs.expired_customer_erasure(
            spark, write_delivery(0, "OLD", datetime(2024, 1, 1)), output
        )
    jobs.expired_customer_erasure(
        spark, write_delivery(1, "NEW", datetime(2025, 1, 1)), output
    )

    layers = ErasableLayers(spark, f"{output}/erasable")
    bronze, silver, gold = (layers.table(name).read() for name in TABLES)
    assert collect_sorted_rows(bronze.select("factura", "nombres")) == [
        ("NEW", "ana"),
        ("OLD", None),
    ]
    for layer_df, copies in ((silver, 1), (gold, 2)):
        row_counts = Counter(
            collect_sorted_rows(layer_df.select("factura", "nombre_cliente", "erased"))
        )
        assert row_counts == {("NEW", "Ana", False): copies, ("OLD", "", True): copies}


def test_batch_months_limits_batch_size_without_splitting_months():
    sizes = {"2025-03": 30, "2025-01": 4, "2025-02": 6, "2025-04": 1, "2025-05": 1}
    assert batch_months(sizes, 10) == [
        ["2025-01", "2025-02"],
        ["2025-03"],
        ["2025-04", "2025-05"],
    ]
    assert batch_months({}, 10) == []


def test_resumed_compaction_skips_completed_batches_and_open_month(
    spark, tmp_path, monkeypatch
):
    def get_partition_mtimes(month: int) -> dict:
        return get_file_mtimes(tmp_path / f"{MONTH}=2025-0{month}")

    def crash_on_february(self, months, *args, rewrite=MonthlyTable.rewrite, **kwargs):
        (crash if "2025-02" in months else rewrite)(self, months, *args, **kwargs)

    table = MonthlyTable(spark, str(tmp_path))
    key = col("factura")
    rows = [
        (f"F{day}", datetime(2025, month, day))
        for month in (1, 2, 3)
        for day in (1, 2, 3)
    ]
    table.stage_load(
        make_df(spark, rows, "factura string, received_at timestamp_ntz"), 0, True
    )
    table.reveal_load(0)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(MonthlyTable, "rewrite", crash_on_february)
        compaction.compact(table, key, max_step_rows=5)
    january_mtimes = get_partition_mtimes(1)
    march_mtimes = get_partition_mtimes(3)
    report = compaction.compact(table, key, until="2025-03-31", max_step_rows=5)
    assert collect_sorted_rows(report.drop("bytes_before", "bytes_after")) == [
        ("2025-01", False, 1, 1),
        ("2025-02", True, 3, 1),
        ("2025-03", False, 3, 3),
    ]
    assert (get_partition_mtimes(1), get_partition_mtimes(3)) == (
        january_mtimes,
        march_mtimes,
    )
    assert collect_sorted_rows(table.read().drop(MONTH)) == sorted(rows)


def test_erasure_requests_apply_only_to_earlier_records(
    spread_spark, people_dir, tmp_path
):
    request_rows = [
        (8, datetime(2024, 1, 1)),
        (8, datetime(2024, 6, 16)),
        (8, datetime(2024, 6, 16)),
        (7, datetime(2024, 1, 5)),
        (7, None),
        (None, datetime(2030, 1, 1)),
        (1 << 32, datetime(2030, 1, 1)),
        (99, datetime(2030, 1, 1)),
    ]
    requests_path = f"{tmp_path}/requests"
    schema = "cliente_id long, requested_at timestamp_ntz"
    make_df(spread_spark, request_rows, schema).write.parquet(requests_path)
    fact = jobs.expired_customer_erasure(
        spread_spark,
        people_dir,
        str(tmp_path),
        "2023-01-01",
        requests=requests_path,
        max_step_rows=3,
    )
    erased_df = fact.where("erased").select(
        "factura", "cliente_id", "num_documento", "nombre_cliente"
    )
    assert collect_sorted_rows(erased_df) == [("B", 8, None, ""), ("D", 8, None, "")]
    contents = repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.rglob("*.parquet")
        ]
    )
    assert "11110002" not in contents and "99990001" in contents
    layers = ErasableLayers(spread_spark, f"{tmp_path}/erasable")
    mtimes_before = get_file_mtimes(tmp_path)
    entries = layers.read_log().where(col("table_name") == GOLD).drop("table_name")
    assert collect_sorted_rows(entries) == [(None, 1, 0), (None, 1, 1)]
    layers.erase_on_request(spread_spark.read.parquet(requests_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_audit_detects_pii_values_in_tables_and_staged_copies(
    spark, people_dir, tmp_path
):
    def count_exposed_rows() -> list[tuple]:
        audit = layers.audit("2024-06-16").where("exposed_rows > 0")
        return collect_sorted_rows(
            audit.groupBy("table_name", "staged").sum("exposed_rows")
        )

    layers = ErasableLayers(spark, str(tmp_path))
    layers.catch_up(Feeds(spark, people_dir))
    assert count_exposed_rows() == [
        (BRONZE, False, 3),
        (GOLD, False, 301),
        (SILVER, False, 3),
    ]
    layers.erase("2024-06-16")
    assert count_exposed_rows() == []
    # Deliberately stage rows that are flagged as erased but still contain a customer name.
    silver = layers.table(SILVER)
    silver.stage_load(
        silver.read().where("erased").withColumn("nombre_cliente", lit("Ana")), 9
    )
    assert count_exposed_rows() == [(SILVER, True, 3)]
