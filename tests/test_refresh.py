"""End-to-end tests for the full refresh, from files on disk to stored tables, and for the CLI."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from tests.awkward_feeds import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    write_feeds,
    write_files,
)
from tillhouse import cli
from tillhouse.feeds import Feeds
from tillhouse.plain_sql import load_statement
from tillhouse.plans import bronze, jobs, refresh, silver
from tillhouse.schema import BRONZE_PURCHASE_COLUMNS, DETAIL_FIELDS, LOAD_TIME
from tillhouse.sources.landing import FILE_FEEDS, parse_file_texts
from tillhouse.sources.storage import read_table
from tillhouse.streaming.runtime import BATCH

AS_OF = "2025-06-16"


@pytest.fixture
def landing(tmp_path) -> list[str]:
    """Populate three landing directories and return the CLI options that point to them."""
    tables = make_edge_case_tables()
    feeds = {
        "store": "store_files",
        "online": "online_files",
        "details": "detail_files",
    }
    folders = {
        name: write_files(tmp_path / name, tables[table])
        for name, table in feeds.items()
    }
    return [f"--{name}={folder}" for name, folder in folders.items()]


def test_cli_refresh_rebuilds_all_layers(spark, awkward_dir, landing, tmp_path, caplog):
    lake_dir = tmp_path / "lake"
    with caplog.at_level(logging.INFO, "tillhouse"):
        cli.main(["refresh", *landing, f"--output={lake_dir}", f"--as-of={AS_OF}"])

    fact_df = read_table(spark, f"{lake_dir}/gold_fact")
    assert_matches_sql(
        fact_df.drop(LOAD_TIME), load_statement("full_refresh"), awkward_dir
    )
    row_counts = {
        name: count
        for name, count, _ in refresh.count_stored_tables(
            spark, str(lake_dir)
        ).collect()
    }
    assert row_counts["silver_purchases"] == row_counts["bronze_purchases"]
    assert row_counts["silver_details"] == row_counts["bronze_details"]
    assert f"gold_fact has {row_counts['gold_fact']} rows" in caplog.text
    assert caplog.text.count("gold_fact row:") == 10
    for status in ("invalid_json", "name_collision", "header_mismatch", "empty"):
        assert f"as {status}" in caplog.text


def test_cli_watch_ingests_landing_directories(spark, awkward_dir, landing, tmp_path):
    for _ in range(2):
        cli.main(["watch", *landing, f"--output={tmp_path}/lake"])
    details_df = read_table(spark, f"{tmp_path}/lake/bronze_details").drop(LOAD_TIME)
    assert_matches_sql(details_df, load_statement("bronze_details"), awkward_dir)


def test_cli_watch_builds_fact_from_bronze_when_as_of_is_set(
    spark, awkward_dir, landing, tmp_path
):
    watch_args = ["watch", *landing, f"--output={tmp_path}/lake"]
    cli.main(watch_args)
    assert not (tmp_path / "lake" / "gold_fact").exists()
    for _ in range(2):
        cli.main([*watch_args, f"--as-of={AS_OF}"])
    fact_df = read_table(spark, f"{tmp_path}/lake/gold_fact").drop(LOAD_TIME, BATCH)
    assert_matches_sql(fact_df, load_statement("full_refresh"), awkward_dir)


def test_cli_watch_produces_same_rows_when_splitting_large_files(
    spark, awkward_dir, landing, tmp_path
):
    for _ in range(2):
        cli.main(["watch", *landing, f"--output={tmp_path}", "--max-whole-bytes=40"])
    assert list(tmp_path.glob("*_file_pieces/0/*.parquet"))
    for table in ("bronze_purchases", "bronze_details"):
        bronze_df = read_table(spark, f"{tmp_path}/{table}").drop(
            LOAD_TIME, bronze.OTHER_FIELDS
        )
        assert_matches_sql(bronze_df, load_statement(table), awkward_dir)

    def collect_rejections(report_df):
        relative_path = substring_index("file_path", "/", -2)
        return collect_sorted_rows(
            report_df.where("status != 'ok'").select(
                relative_path, "status", "extra_columns"
            )
        )

    rejected_df = spark.read.parquet(
        *(str(path) for path in tmp_path.glob("rejected_*/*.parquet"))
    )
    feeds = Feeds(spark, awkward_dir)
    parsed_feeds = (
        parse_file_texts(feeds.texts(feed).where("file_text != ''"), feed)
        for feed in FILE_FEEDS
    )
    assert collect_rejections(rejected_df) == collect_rejections(
        bronze.intake_report(*parsed_feeds)
    )


def test_cli_runs_and_lists_jobs(spark, awkward_dir, tmp_path, capsys):
    run_args = [
        "run",
        "order_age_by_as_of",
        "--data",
        awkward_dir,
        "--save",
        str(tmp_path / "ages"),
    ]
    cli.main([*run_args, "as_of=2025-07-01", "days_ahead=1"])
    dates_df = read_table(spark, str(tmp_path / "ages")).select("as_of").distinct()
    assert sorted(str(row.as_of) for row in dates_df.collect()) == [
        "2025-07-01",
        "2025-07-02",
    ]
    with pytest.raises(ValueError, match="colour"):
        cli.main([*run_args, "colour=red"])
    cli.main(["list"])
    assert "gold_fact(output, as_of)" in capsys.readouterr().out


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    def run_refresh() -> dict:
        inputs = Feeds(spark, awkward_dir).raw_inputs
        refresh.run_pipeline(
            spark, inputs, str(tmp_path), AS_OF, loaded_at=datetime(2025, 6, 17)
        )
        return {
            name: collect_sorted_rows(read_table(spark, f"{tmp_path}/{name}"))
            for name in refresh.TABLES
        }

    assert run_refresh() == run_refresh()


def test_layer_failure_propagates_and_skips_downstream_layers(
    spark, awkward_dir, tmp_path
):
    def fail_after_silver_purchases(table: str) -> None:
        if table == "silver_purchases":
            raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost the cluster"):
        inputs = Feeds(spark, awkward_dir).raw_inputs
        refresh.run_pipeline(
            spark, inputs, str(tmp_path), AS_OF, on_stored=fail_after_silver_purchases
        )
    written_tables = tuple(
        name for name in refresh.TABLES if (tmp_path / name).exists()
    )
    assert written_tables == refresh.TABLES[:3]


def test_write_error_propagates(spark, awkward_dir, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        jobs.full_refresh(spark, awkward_dir, str(tmp_path / "file"))


def test_invalid_as_of_date_fails_before_any_write(spark, awkward_dir, tmp_path):
    for job in (jobs.full_refresh, jobs.gold_fact, jobs.silver_purchases):
        with pytest.raises(ValueError, match="yyyy-MM-dd"):
            job(spark, awkward_dir, str(tmp_path), as_of="16/06/2025")
    assert not list(tmp_path.iterdir())


def test_silver_requires_every_bronze_column(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    for column in BRONZE_PURCHASE_COLUMNS:
        with pytest.raises(ValueError, match=column):
            silver.silver_purchases(feeds.raw_purchases.drop(column), AS_OF)
    for column in DETAIL_FIELDS:
        with pytest.raises(ValueError, match=column):
            silver.silver_details(feeds.raw_details.drop(column))


def test_extra_fields_are_preserved_as_columns(spark, awkward_dir, tmp_path):
    jobs.bronze_purchases(spark, awkward_dir, str(tmp_path))
    rows = [
        row.asDict()
        for row in read_table(spark, f"{tmp_path}/bronze_purchases").collect()
    ]
    assert {pair for row in rows for pair in list(row.items())[15:-1]} >= {
        ("nro._caja", "4"),
        ("método_pago", "Efectivo"),
        ("es_regalo", "true"),
        ("fecha__envio", "01/06/2025"),
    }


def test_any_number_of_extra_fields_become_columns(spark, tmp_path):
    field_names = [f"campo{index:03d}" for index in range(150)]
    text = "\n".join(
        ";".join(["Factura", *field_names, last_field])
        for last_field in ("Tipo Compra", "x")
    )
    files = {
        "store_files": [{"file_path": "compras/1/Presencial.csv", "file_text": text}]
    }
    jobs.bronze_purchases(spark, write_feeds(tmp_path / "feeds", files), str(tmp_path))
    row = read_table(spark, f"{tmp_path}/bronze_purchases").first()
    assert list(row.asDict().items())[15:-1] == list(zip(field_names, field_names))
    assert row[bronze.OTHER_FIELDS] == {"tipo_compra": "x"}


def test_preview_returns_ten_complete_fact_rows(spark, awkward_dir):
    preview_rows = collect_sorted_rows(
        jobs.fact_preview(spark, awkward_dir).drop(LOAD_TIME)
    )
    fact_rows = list(
        map(
            repr,
            collect_sorted_rows(jobs.gold_fact(spark, awkward_dir).drop(LOAD_TIME)),
        )
    )
    assert len(preview_rows) == 10
    for row in preview_rows:
        fact_rows.remove(repr(row))


@pytest.mark.parametrize("copies, shown", [(1, 4), (3, 10)])
def test_preview_with_few_invoices_returns_all_rows_up_to_limit(
    spark, tmp_path, copies, shown
):
    purchases = [
        {"factura": invoice} for invoice in ["A"] * copies + ["no lines", None]
    ]
    line_items = [
        {"factura": invoice} for invoice in ["no purchase", None] * 20 + ["a"] * 4
    ]
    data_dir = write_feeds(
        tmp_path, {"store_purchases": purchases, "purchase_details": line_items}
    )
    assert (
        collect_sorted_rows(jobs.fact_preview(spark, data_dir).select("factura"))
        == [("A",)] * shown
    )
