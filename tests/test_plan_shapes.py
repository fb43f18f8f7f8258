"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from tillhouse.catalog import get_all_jobs
from tillhouse.feeds import Feeds
from tillhouse.plans import bronze, gold, silver


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_bronze_and_silver_avoid_shuffles_and_python_udfs(spark, sample_dir):
    inputs = Feeds(spark, sample_dir).raw_inputs
    bronze_df = bronze.build_bronze_purchases(inputs.store, inputs.online)
    purchases_df = silver.silver_purchases(bronze_df, "2025-06-16")
    for silver_df in (
        purchases_df,
        silver.silver_details(bronze.build_bronze_details(inputs.details)),
    ):
        assert not re.search("Exchange|Python|Arrow", get_physical_plan(silver_df))


def test_each_document_is_parsed_once(spark, sample_dir):
    inputs = Feeds(spark, sample_dir).raw_inputs
    plan = get_physical_plan(bronze.build_bronze_purchases(inputs.store, inputs.online))
    assert plan.count("from_json(") == 1 and plan.count('$1"$2"') == 1


def test_fact_prunes_unused_columns(spread_spark, sample_dir):
    feeds = Feeds(spread_spark, sample_dir)
    plan = get_physical_plan(gold.gold_fact(feeds.purchases, feeds.details))
    unused_columns = {"nota", "fecha_entrega", "oferta_id", "file_path", "received_at"}
    assert not get_scanned_columns(plan) & unused_columns
    assert len(re.findall(r"hashpartitioning\(_salt#\d+, factura", plan)) == 2


def test_layer_row_counts_scan_only_invoice_column_without_joins(spark, sample_dir):
    plan = get_physical_plan(get_all_jobs()["layer_row_counts"](spark, sample_dir))
    assert get_scanned_columns(plan) == {"factura"} and "Join" not in plan


@pytest.mark.parametrize(
    "name", ["latest_purchases", "latest_details", "duplicate_invoices"]
)
def test_duplicates_are_partially_aggregated_before_shuffle(
    spread_spark, sample_dir, name
):
    plan = get_physical_plan(get_all_jobs()[name](spread_spark, sample_dir))
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "basket_pairs",
        "similar_customer_names",
        "daily_sales_trend",
        "orders_in_transit",
        "customer_rfm",
        "invoice_customer_versions",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spread_spark, awkward_dir, name):
    plan = get_physical_plan(get_all_jobs()[name](spread_spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_preview_shuffles_only_per_invoice_counts(spread_spark, sample_dir):
    plan = get_physical_plan(get_all_jobs()["fact_preview"](spread_spark, sample_dir))
    assert plan.count("hashpartitioning(") == 1 and "partial_count" in plan


def test_prunes_columns_after_last_required_column(spark, sample_dir):
    plan = get_physical_plan(Feeds(spark, sample_dir).invoices(through="cliente_id"))
    assert not get_scanned_columns(plan) & {
        "nombres",
        "apellidos",
        "vendedor",
        "departamento",
    }
