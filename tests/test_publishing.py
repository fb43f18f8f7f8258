"""Tests for star schema keys, bucketed joins and release audits, including failure recovery."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, when

from tests.awkward_feeds import DETAIL_HEADER, DETAIL_LINE, STORE_HEADER, STORE_LINE
from tests.support import (
    assert_matches_sql,
    crash,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    write_feeds,
)
from tillhouse import cli
from tillhouse.feeds import Feeds
from tillhouse.plain_sql import load_statement
from tillhouse.plans import refresh
from tillhouse.plans.counting import CountingWriter, TableCounts
from tillhouse.publishing import jobs, releases, star
from tillhouse.publishing.buckets import SKEWED, BucketedSilver
from tillhouse.publishing.releases import Releases, broken_rules
from tillhouse.publishing.star import (
    DIMENSIONS,
    DIMENSION_KEYS,
    ReferentialIntegrityError,
    Dimension,
    StarSchema,
)
from tillhouse.schema import DEFAULT_AS_OF, LOAD_TIME
from tillhouse.sources.storage import materialize

LATE_FROM = "2025-01-08"
SURROGATE_KEY_DIMENSIONS = ("customer", "product", "seller")


def get_surrogate_keys(star_schema: StarSchema, name: str) -> dict[tuple, int]:
    rows = (
        star_schema.dimension(name)
        .read()
        .select(f"{name}_key", *DIMENSIONS[name])
        .collect()
    )
    keys = {row[1:]: row[0] for row in rows}
    assert len(rows) == len(keys) == len(set(keys.values()))
    return keys


def assert_matches_fact(joined_df, data_dir: str) -> None:
    assert_matches_sql(
        joined_df.drop(*DIMENSION_KEYS[1:]),
        load_statement("gold_star_schema"),
        data_dir,
    )


def test_surrogate_keys_are_stable_across_loads_failures_and_reruns(
    spread_spark, awkward_dir, tmp_path, monkeypatch
):
    star_schema = StarSchema(spread_spark, f"{tmp_path}/star")
    early_feeds = jobs.EarlyFeeds(spread_spark, awkward_dir, late_from=LATE_FROM)
    star_schema.load(early_feeds.purchases, early_feeds.details)
    initial_keys = {name: get_surrogate_keys(star_schema, name) for name in DIMENSIONS}
    initial_count = star_schema.fact().count()
    initial_mtimes = get_file_mtimes(tmp_path / "star" / "dim_customer")

    def fail_product_rename(spark, path, name, original_rename=star.rename_file):
        (crash if "dim_product" in path else original_rename)(spark, path, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(star, "rename_file", fail_product_rename)
        jobs.gold_star_schema(spread_spark, awkward_dir, str(tmp_path))
    assert star_schema.read().count() == initial_count

    joined_df = materialize(
        jobs.gold_star_schema(spread_spark, awkward_dir, str(tmp_path))
    )
    assert_matches_fact(joined_df, awkward_dir)
    assert (
        initial_mtimes.items()
        < get_file_mtimes(tmp_path / "star" / "dim_customer").items()
    )
    for name, columns in DIMENSIONS.items():
        keys = get_surrogate_keys(star_schema, name)
        assert initial_keys[name].items() < keys.items()
        assert set(collect_sorted_rows(joined_df.select(*columns))) == keys.keys()
        assert not set(columns) & set(star_schema.fact().columns)
        if name in SURROGATE_KEY_DIMENSIONS:
            assert sorted(initial_keys[name].values()) == list(
                range(1, len(initial_keys[name]) + 1)
            )
            assert sorted(keys.values()) == list(range(1, len(keys) + 1))

    dimension_mtimes = [
        get_file_mtimes(tmp_path / "star" / f"dim_{name}") for name in DIMENSIONS
    ]
    rerun_df = jobs.gold_star_schema(spread_spark, awkward_dir, str(tmp_path))
    assert repr(collect_sorted_rows(rerun_df)) == repr(collect_sorted_rows(joined_df))
    assert [
        get_file_mtimes(tmp_path / "star" / f"dim_{name}") for name in DIMENSIONS
    ] == dimension_mtimes
    dates_by_key = {
        row[0]: row[1:-1] for row in star_schema.dimension("date").read().collect()
    }
    assert dates_by_key[0] == (None,) * 5 and dates_by_key[20240305] == (
        date(2024, 3, 5),
        2024,
        1,
        3,
        2,
    )


def test_surrogate_keys_are_sequential_across_partitions(spread_spark, tmp_path):
    dimension = Dimension(spread_spark, str(tmp_path), "key", ["id"])
    dimension.extend(spread_spark.range(4000), materialize)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert (
        len(row_counts) > 1
        and dimension.read().where("key = id + 1").count() == sum(row_counts) == 4000
    )


def test_fact_violating_referential_integrity_is_not_written(spark, tmp_path):
    tables = {
        "store_purchases": [{"factura": "A"}],
        "purchase_details": [{"factura": "A"}],
    }
    feeds = Feeds(spark, write_feeds(tmp_path, tables))
    star_schema = StarSchema(spark, f"{tmp_path}/star")
    star_schema.load(feeds.purchases, feeds.details)
    with pytest.raises(ReferentialIntegrityError, match="product_key None has 0 rows"):
        star_schema.check_keys(
            star_schema.fact().withColumn("product_key", lit(None).cast("long"))
        )

    # Deliberately corrupt the dimension by adding a second seller with the same surrogate key.
    duplicate_key_df = (
        star_schema.dimension("seller")
        .read()
        .drop("load")
        .withColumn("vendedor", lit("Eva"))
    )
    duplicate_key_df.write.parquet(f"{tmp_path}/star/dim_seller/load=1")
    fact_mtimes = get_file_mtimes(tmp_path / "star" / "fact")
    with pytest.raises(ReferentialIntegrityError, match="seller_key 1 has 2 rows"):
        star_schema.load(feeds.purchases, feeds.details)
    assert get_file_mtimes(tmp_path / "star" / "fact") == fact_mtimes


def test_bucketed_join_avoids_shuffle_and_isolates_skewed_invoices(
    spread_spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir, buckets in ((awkward_dir, 5), (sample_dir, 3)):
        counts_df = jobs.bucketed_silver_tables(
            spread_spark, data_dir, str(tmp_path), buckets=buckets, prefix="shop"
        )
    rows = counts_df.collect()
    tables = BucketedSilver(spread_spark, str(tmp_path), "shop")
    # Simulate a later session with no metastore, where only the files remain.
    spread_spark.sql("DROP TABLE shop_purchases")
    spread_spark.sql("DROP TABLE shop_details")
    tables.attach()
    for name in ("purchases", "details"):
        stored_df = spread_spark.table(f"shop_{name}").drop(SKEWED, LOAD_TIME)
        assert_matches_sql(stored_df, load_statement(f"silver_{name}"), sample_dir)
    assert_matches_sql(tables.fact(), load_statement("gold_fact"), sample_dir)

    non_skewed_df = tables.read("purchases", False).join(
        tables.read("details", False), "factura"
    )
    assert "Exchange" not in get_physical_plan(non_skewed_df.groupBy("factura").count())
    assert (
        re.findall(r"hashpartitioning\((\w+)", get_physical_plan(tables.fact()))
        == ["_salt"] * 2
    )

    buckets = defaultdict(set)
    files_by_invoice = defaultdict(set)
    for path in tmp_path.glob("*/copy-1/*/*.parquet"):
        bucket = int(re.search(r"_(\d{5})\.", path.name)[1])
        for invoice in pq.ParquetFile(path).read()["factura"].to_pylist():
            buckets[invoice].add(
                None if path.parent.name == f"{SKEWED}=true" else bucket
            )
            files_by_invoice[invoice].add(path)
    assert {row.factura: {row.bucket} for row in rows} == buckets
    assert {row.factura for row in rows if row.bucket is None} == {None, "F000-0000000"}
    assert len(files_by_invoice["F000-0000000"]) > 4
    assert max(Counter(row.bucket for row in rows).values()) < 1.2 * len(rows) / 3


def test_tables_from_different_versions_are_not_joined(spark, tmp_path, monkeypatch):
    def publish(copies: int) -> None:
        rows_by_feed = dict.fromkeys(
            ("store_purchases", "purchase_details"), [{"factura": "A"}] * copies
        )
        data_dir = write_feeds(tmp_path / f"feeds-{copies}", rows_by_feed)
        jobs.bucketed_silver_tables(
            spark, data_dir, str(tmp_path), buckets=2, prefix="halved"
        )

    def fail_details_save(
        self, layout, skewed_invoices, name, df, original_save=BucketedSilver._save
    ):
        return (original_save if name == "purchases" else crash)(
            self, layout, skewed_invoices, name, df
        )

    def fail_details_attach(self, table, original_forget=BucketedSilver._forget):
        (crash if table == "halved_details" else original_forget)(self, table)

    tables = BucketedSilver(spark, str(tmp_path), "halved")
    publish(1)
    snapshot_df = tables.fact()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BucketedSilver, "_save", fail_details_save)
        publish(2)
    assert tables.fact().count() == spark.table("halved_purchases").count() == 1

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BucketedSilver, "_forget", fail_details_attach)
        publish(3)
    with pytest.raises(RuntimeError, match="do not belong together"):
        tables.fact()
    tables.attach()
    assert (tables.fact().count(), snapshot_df.count()) == (9, 1)
    table_names = [table.name for table in spark.catalog.listTables(pattern="halved*")]
    assert sorted(table_names) == ["halved_details", "halved_purchases"]


def test_table_name_conflict_preserves_existing_view(spark, empty_dir, tmp_path):
    spark.range(3).createOrReplaceTempView("taken_purchases")
    with pytest.raises(ValueError, match="taken_purchases is taken"):
        jobs.bucketed_silver_tables(spark, empty_dir, str(tmp_path), prefix="taken")
    assert spark.table("taken_purchases").count() == 3


@pytest.mark.parametrize(
    "counts, limit, broken",
    [
        ((0, 0), 1, ["empty"]),
        ((100, 29), 0.29, []),
        ((100, 6), 0.05, ["null_invoices"]),
    ],
)
def test_audit_reports_rule_violations(counts, limit, broken):
    assert broken_rules(TableCounts(*counts), limit) == broken


def test_counting_writer_triggers_no_extra_spark_job(spark, tmp_path):
    invoices_df = spark.range(10).select(when(col("id") > 2, "").alias("factura"))
    writer, sc = CountingWriter(), spark.sparkContext
    sc.setJobGroup("counted", "one write")
    writer(invoices_df, f"{tmp_path}/table")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert writer.counts == {"table": (10, 3)}
    assert len(sc.statusTracker().getJobIdsForGroup("counted")) == 1


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory) -> str:
    """Write an early purchase with two line items, plus 18 late line items, one with no invoice."""

    def make_file_row(path: str, is_early: bool, *lines: str) -> dict:
        received_at = datetime(2025, 5, 31) if is_early else datetime(2025, 6, 1)
        return {
            "file_path": path,
            "received_at": received_at,
            "file_text": "\n".join(lines),
        }

    tables = {
        "store_files": [
            make_file_row("1/Presencial.csv", True, STORE_HEADER, STORE_LINE)
        ],
        "detail_files": [
            make_file_row("1/Sur.csv", True, DETAIL_HEADER, DETAIL_LINE, DETAIL_LINE),
            make_file_row("2/Sur.csv", False, DETAIL_HEADER, *[DETAIL_LINE] * 17, "9"),
        ],
    }
    return write_feeds(tmp_path_factory.mktemp("files"), tables)


def test_failed_publish_attempt_is_not_visible_to_readers(spark, files_dir, tmp_path):
    report_df = jobs.audited_publication(spark, files_dir, str(tmp_path))
    assert collect_sorted_rows(
        report_df.where("table_name = 'silver_details'").drop("table_name")
    ) == [
        (1, 2, 0, True, 1, 2),
        (2, 20, 1, False, 1, 2),
        (3, 20, 1, True, 3, 20),
    ]
    audits_df = Releases(spark, f"{tmp_path}/releases").audits()
    assert collect_sorted_rows(
        audits_df.select(*report_df.columns[:4])
    ) == collect_sorted_rows(report_df.select(report_df.columns[:4]))
    assert collect_sorted_rows(
        audits_df.select("attempt", "table_name", explode("broken_rules"))
    ) == [
        (2, "bronze_details", "null_invoices"),
        (2, "silver_details", "null_invoices"),
    ]


def test_release_publishes_all_tables_atomically(
    spark, files_dir, tmp_path, monkeypatch
):
    def get_row_counts(release) -> list[int]:
        return [release.table(name).count() for name in refresh.TABLES]

    release_store = Releases(spark, str(tmp_path))
    inputs = Feeds(spark, files_dir).raw_inputs
    assert release_store.current() is None
    release_store.attempt(jobs.EarlyFeeds(spark, files_dir).raw_inputs, DEFAULT_AS_OF)
    snapshot_df = release_store.current().table("gold_fact")
    for target in ((refresh, "store_gold_fact"), (releases, "create_marker")):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(*target, crash)
            release_store.attempt(inputs, DEFAULT_AS_OF)
        assert get_row_counts(release_store.current()) == [1, 2, 1, 2, 2]

    assert (
        release_store.attempt(inputs, DEFAULT_AS_OF).number
        == release_store.current().attempt
        == 4
    )
    assert get_row_counts(release_store.current()) == [1, 20, 1, 20, 19]
    assert len(snapshot_df.collect()) == 2


def test_cli_publishes_only_when_audit_passes(spark, tmp_path):
    texts = {
        "store.csv": f"{STORE_HEADER}\n{STORE_LINE}",
        "online.json": '[{"VentaID": 1}]',
        "details.csv": f"{DETAIL_HEADER}\n{DETAIL_LINE}",
    }
    command = [
        "refresh",
        "--publish",
        f"--output={tmp_path}/lake",
        "--as-of=2025-06-16",
    ]
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
        command.append(f"--{name.partition('.')[0]}={tmp_path / name}")
    with pytest.raises(SystemExit, match="null_invoices"):
        cli.main(command)
    cli.main([*command, "--max-null-share=0.5"])
    assert Releases(spark, f"{tmp_path}/lake").current().attempt == 2


def test_excessive_row_count_drop_is_rejected_and_release_can_be_rolled_back(
    spark, files_dir, tmp_path
):
    release_store = Releases(spark, str(tmp_path))
    release_store.attempt(
        Feeds(spark, files_dir).raw_inputs, DEFAULT_AS_OF, max_shrink=0
    )
    partial_inputs = jobs.EarlyFeeds(spark, files_dir).raw_inputs
    rejected_attempt = release_store.attempt(
        partial_inputs, DEFAULT_AS_OF, max_shrink=0.895
    )
    shrunk_tables = {
        name
        for name, rules in rejected_attempt.broken_rules.items()
        if rules == ["shrunk"]
    }
    assert (
        shrunk_tables == {"bronze_details", "silver_details"}
        and release_store.current().attempt == 1
    )
    assert release_store.attempt(partial_inputs, DEFAULT_AS_OF, max_shrink=0.9).passed
    snapshot_df = release_store.current().table("gold_fact")

    with pytest.raises(ValueError, match="never published"):
        release_store.withdraw(2)
    for _ in range(2):
        cli.main(["withdraw", f"--output={tmp_path}", "--attempt=3"])
        assert release_store.current().attempt == 1
    assert (
        release_store.current().table("gold_fact").count(),
        snapshot_df.count(),
    ) == (19, 2)
    assert release_store.withdraw(1) is None


def test_rollback_to_expired_release_is_rejected(spark, tmp_path):
    # Synthetic markers for two releases whose directories were deleted after the retention period.
    (tmp_path / "published").mkdir()
    for attempt in (1, 2):
        (tmp_path / "published" / f"{attempt:010d}").touch()
    with pytest.raises(FileNotFoundError, match="no longer whole"):
        Releases(spark, str(tmp_path)).withdraw(2)
    assert Releases(spark, str(tmp_path)).withdraw(1).attempt == 2
