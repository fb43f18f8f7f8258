"""Tests that streaming output is independent of input batching, arrival order and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward_feeds import make_edge_case_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    submit_selected_steps,
    write_feeds,
)
from tillhouse.catalog import get_area_jobs
from tillhouse.plain_sql import expand_includes, load_statement
from tillhouse.schema import LOAD_TIME
from tillhouse.sources.landing import FILE_FEEDS
from tillhouse.sources.storage import read_table
from tillhouse.streaming import jobs, layers
from tillhouse.streaming.runtime import (
    Streams,
    create_file_stream_reader,
    build_invoice_range_filter,
    await_queries,
)

STREAMING_JOBS = get_area_jobs("streaming")
NUM_DELIVERIES = 3


def delete_last_commits(output_dir: Path) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_restarts(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(job_name: str):
        data_dir = root / job_name / "feeds"
        output_dir = root / job_name / "tables"
        for part in range(NUM_DELIVERIES):
            delivery = {
                table: rows[part::NUM_DELIVERIES]
                for table, rows in make_edge_case_tables().items()
            }
            write_feeds(data_dir, delivery, part)
            for file in data_dir.glob(f"*/{part}.parquet"):
                backdated_mtime = (datetime.now() - timedelta(30 * part)).timestamp()
                os.utime(file, (backdated_mtime, backdated_mtime))
            result = STREAMING_JOBS[job_name](spark, str(data_dir), str(output_dir))
            if part == 1:
                delete_last_commits(output_dir)
        return result.drop(LOAD_TIME).toArrow()

    return submit_selected_steps(request, run_with_restarts)


def test_concurrent_layers_match_full_refresh(spark, awkward_dir, tmp_path):
    feeds = jobs.FeedStreams(spark, awkward_dir)
    runner = Streams(spark, str(tmp_path), "1 second")
    stages = layers.start_all_layers(runner, *map(feeds.texts, FILE_FEEDS), feeds.as_of)
    queries = [query for stage in stages for query in stage]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    fact = runner.read("gold_fact").drop(LOAD_TIME)
    assert_same_table(
        fact.toArrow(), run_sql(load_statement("full_refresh"), awkward_dir)
    )


def test_stage_startup_failure_stops_upstream_queries(spark, awkward_dir, tmp_path):
    runner = Streams(spark, str(tmp_path), interval="1 second")
    upstream_queries = []

    def start_stages():
        purchases = jobs.FeedStreams(spark, awkward_dir).table("store_purchases")
        upstream_queries.append(runner.append(purchases, "purchases"))
        yield upstream_queries
        raise OSError("no such folder")

    with pytest.raises(OSError, match="no such folder"):
        runner.run_chain(start_stages())
    assert not upstream_queries[0].isActive


@pytest.mark.parametrize(
    "kind, feeds", [("detail", "'detail'"), ("purchase", "'store', 'online'")]
)
def test_rejected_files_are_reported(spark, awkward_dir, tmp_path, kind, feeds):
    STREAMING_JOBS[f"stream_bronze_{kind}s"](spark, awkward_dir, str(tmp_path))
    rejected = read_table(spark, f"{tmp_path}/rejected_{kind}_files").select(
        "file_path", "status"
    )
    expected_sql = expand_includes(
        "SELECT file_path, status FROM {{file_intake_check}}"
        f" WHERE feed IN ({feeds}) AND status <> 'ok'"
    )
    assert_same_table(rejected.toArrow(), run_sql(expected_sql, awkward_dir))


def test_backlog_is_split_into_micro_batches(spark, awkward_dir, tmp_path):
    for part in range(NUM_DELIVERIES):
        delivery = {
            table: rows[part::NUM_DELIVERIES]
            for table, rows in make_edge_case_tables().items()
        }
        data_dir = write_feeds(tmp_path / "feeds", delivery, part)
    fact = jobs.stream_gold_join(spark, data_dir, str(tmp_path), max_files=1).drop(
        LOAD_TIME
    )
    assert len(list(tmp_path.glob("gold_fact/batch=*"))) == NUM_DELIVERIES
    assert_same_table(fact.toArrow(), run_sql(load_statement("gold_fact"), awkward_dir))


def test_invoice_range_filter_is_pushed_down_to_history_scan(spark, tmp_path):
    invoice_expr = "concat('F00', id % 3, '-', lpad(id, 7, '0')) AS factura"
    spark.range(9000).selectExpr(invoice_expr).write.parquet(str(tmp_path / "history"))
    batch_df = spark.range(8970, 9000).selectExpr(invoice_expr)
    filtered_df = read_table(spark, str(tmp_path / "history")).where(
        build_invoice_range_filter(batch_df)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(batch_df)
    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)


def test_orphan_alerts_update_with_event_time_and_late_data(spark, tmp_path):
    def day(day_of_month: int) -> datetime:
        return datetime(2025, 1, day_of_month)

    def ingest_and_get_alerts(
        part: int, lines: list[tuple], purchases: list[tuple]
    ) -> list[tuple]:
        tables = {
            table: [
                {"factura": invoice, "received_at": day(arrival_day)}
                for invoice, arrival_day in rows
            ]
            for table, rows in {
                "purchase_details": lines,
                "store_purchases": purchases,
            }.items()
        }
        data_dir = write_feeds(tmp_path / "feeds", tables, part)
        alerts = jobs.stream_orphan_lines(spark, data_dir, str(tmp_path / "tables"))
        return collect_sorted_rows(alerts.select("factura", "lines", "resolved_at"))

    assert ingest_and_get_alerts(0, [("A", 2), ("A", 16), ("B", 9)], [("B", 16)]) == []
    assert ingest_and_get_alerts(1, [(None, 17)], []) == [("A", 2, None)]
    assert ingest_and_get_alerts(2, [("B", 1)], [("A", 16)]) == [("B", 2, day(16))]


def test_query_failure_stops_other_queries_and_propagates(spark, awkward_dir, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    runner = Streams(spark, str(tmp_path), interval="1 second")
    reader = create_file_stream_reader(spark).schema("factura string")
    lines = reader.parquet(f"{awkward_dir}/purchase_details.parquet")
    healthy_query = runner.append(lines, "healthy")
    with pytest.raises(Exception, match="disk full"):
        await_queries(healthy_query, runner.on_batches(lines, "broken", fail_batch))
    assert not healthy_query.isActive
