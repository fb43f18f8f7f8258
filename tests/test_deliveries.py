"""The delivery stream evicts closed sessions from state but still applies late lines to them."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tests.awkward_feeds import make_edge_case_tables
from tests.support import assert_matches_sql, crash, collect_sorted_rows, write_feeds
from tillhouse.plain_sql import load_statement
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming import jobs
from tillhouse.streaming.deliveries import LATE_LINES, DeliverySessions
from tillhouse.streaming.runtime import Streams

# Daylight saving time starts in New York on this date, which must not affect the results.
START = datetime(2025, 3, 9)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("invoice", ["A", None])
def test_late_lines_create_extend_and_merge_closed_sessions(
    spark, tmp_path, monkeypatch, invoice
):
    new_york_spark = spark.newSession()
    new_york_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    runner = Streams(new_york_spark, f"{tmp_path}/tables")

    def write_batch(part: int, *time_offsets: timedelta) -> None:
        lines = [
            {"factura": invoice, "unidades": "2", "received_at": START + t}
            for t in time_offsets
        ]
        write_feeds(tmp_path, {"purchase_details": lines}, part)

    def collect_spans(deliveries) -> list[tuple]:
        rows = deliveries.select("first_received", "last_received", "lines").collect()
        return sorted(
            (first - START, last - START, line_count)
            for first, last, line_count in rows
        )

    def run_stream() -> list[tuple]:
        return collect_spans(
            jobs.stream_delivery_sessions(new_york_spark, str(tmp_path), runner.root)
        )

    write_batch(
        0, 0 * HOUR, 6 * HOUR, 12 * HOUR + TICK, 30 * HOUR, 46 * HOUR, 100 * HOUR
    )
    closed_spans = [
        (0 * HOUR, 6 * HOUR, 2),
        (*[12 * HOUR + TICK] * 2, 1),
        (30 * HOUR, 30 * HOUR, 1),
    ]
    open_spans = [(46 * HOUR, 46 * HOUR, 1), (100 * HOUR, 100 * HOUR, 1)]
    assert run_stream() == closed_spans + open_spans
    assert collect_spans(DeliverySessions(runner).open_after(0)) == open_spans

    late_offsets = [-20 * HOUR, -HOUR, 9 * HOUR, 36 * HOUR, 41 * HOUR, 52 * HOUR - TICK]
    write_batch(1, *late_offsets, 52 * HOUR, 500 * HOUR)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patched.setattr(KeyedTable, "patch", crash)
        run_stream()
    assert run_stream() == [
        (-20 * HOUR, -20 * HOUR, 1),
        (-HOUR, 12 * HOUR + TICK, 5),
        (30 * HOUR, 52 * HOUR, 6),
        (100 * HOUR, 100 * HOUR, 1),
        (500 * HOUR, 500 * HOUR, 1),
    ]
    assert collect_spans(DeliverySessions(runner).open_after(1)) == [
        (500 * HOUR, 500 * HOUR, 1)
    ]
    assert (
        sorted(row.received_at - START for row in runner.read(LATE_LINES).collect())
        == late_offsets
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_sessions_are_independent_of_batch_order(
    spread_spark, awkward_dir, tmp_path, newest_first
):
    lines = make_edge_case_tables()["purchase_details"]
    lines.sort(
        key=lambda line: line.get("received_at", datetime(2025, 1, 1)),
        reverse=newest_first,
    )
    for part in range(3):
        write_feeds(
            tmp_path, {"purchase_details": lines[part * 500 : (part + 1) * 500]}, part
        )
        os.utime(
            tmp_path / f"purchase_details.parquet/{part}.parquet", (10**9 + part,) * 2
        )
    runner = Streams(spread_spark, f"{tmp_path}/tables")
    result = jobs.stream_delivery_sessions(
        spread_spark, str(tmp_path), runner.root, gap_hours=144, max_files=1
    )
    reference_sql = load_statement("stream_delivery_sessions").replace(
        "6 HOUR", "144 HOUR"
    )
    assert_matches_sql(result, reference_sql, awkward_dir)
    assert bool(collect_sorted_rows(runner.read(LATE_LINES))) == newest_first
    assert DeliverySessions(runner).open_after(2).count() < result.count() / 10
    with pytest.raises(ValueError, match="was begun with"):
        jobs.stream_delivery_sessions(
            spread_spark, str(tmp_path), runner.root, gap_hours=6
        )
