"""Small synthetic cases with hand-computed expected results, independent of the reference SQL."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.support import make_df, get_physical_plan, collect_sorted_rows, write_feeds
from tillhouse.matching import customers, products
from tillhouse.models import orders
from tillhouse.plans import jobs as plans
from tillhouse.quality.anomalies import draw_audit_sample
from tillhouse.reports import jobs as reports
from tillhouse.reports.sales import invoice_quantiles
from tillhouse.sources.storage import scratch_tables
from tillhouse.traces.jobs import trace_normalize_code


def test_cancellation_risk_learns_high_cardinality_seller_effects(spark):
    constant_columns = ("tipo_compra", "tipo_cliente", "departamento", "metodo_pago")
    invoices = spark.range(9000).selectExpr(
        "string(id) AS factura",
        "string(id % 900) AS vendedor",
        "if(id < 8100, date'2025-01-06', date'2025-03-03') AS fecha_orden",
        "if(id % 2 = 0, 'Cancelado', 'Entregado') AS estado",
        *(f"'x' AS {name}" for name in constant_columns),
    )
    predictions = orders.cancellation_risk(invoices, date(2025, 3, 1)).collect()
    assert len(predictions) == 900
    assert all(
        row.probability > 0.9 if row.cancelled else row.probability < 0.1
        for row in predictions
    )


def test_daily_status_counts_cover_full_change_log(spark, tmp_path):
    changes = [
        {
            "change_id": day,
            "factura": "A",
            "estado": status,
            "changed_at": datetime(2025, 6, day),
        }
        for day, status in ((29, "1"), (30, "5"))
    ]
    updates = [{**change, "change_type": "U"} for change in changes]
    data_dir = write_feeds(tmp_path, {"purchase_changes": updates})
    counts = reports.daily_status_counts(spark, data_dir).select(
        "estado", F.day("day"), "invoices"
    )
    assert collect_sorted_rows(counts) == [
        ("Creado", 29, 1),
        ("Creado", 30, 0),
        ("Entregado", 29, 0),
        ("Entregado", 30, 1),
    ]


def test_quantiles_preserve_decimal_precision_for_large_amounts(spread_spark):
    large_amount = Decimal("123456789012345678.91")
    amounts = Decimal("0.10"), Decimal("0.30"), large_amount
    rows = [("Online", None, "Creado", amount) for amount in amounts]
    ddl = "tipo_compra string, departamento string, estado string, amount decimal(38,2)"
    quantiles = invoice_quantiles(make_df(spread_spark, rows, ddl))
    assert collect_sorted_rows(quantiles) == [
        ("Online", None, 3, Decimal("0.30"), large_amount, large_amount)
    ]


def test_jobs_apply_their_own_line_filtering_and_deduplication(spark, tmp_path):
    purchases = [{"factura": "A", "estado": "5"}, {"factura": "B", "estado": "4"}]
    lines = [("A", "n/a", "5")] * 2 + [
        ("A", "?", "5"),
        ("a ", "1", "-2"),
        ("B", "2", "9"),
    ]
    details = [
        {"factura": invoice, "detalle_id": line_id, "unidades": units, "producto": "P"}
        for invoice, line_id, units in lines
    ]
    data_dir = write_feeds(
        tmp_path, {"store_purchases": purchases, "purchase_details": details}
    )

    returns = reports.product_returns(spark, data_dir).select(
        "sold_units", "returned_units"
    )
    assert collect_sorted_rows(returns) == [(15, 2)]
    fact = plans.deduplicated_fact(spark, data_dir).where("factura = 'A'")
    assert sorted(row.unidades for row in fact.collect()) == [-2, 5, 5]
    code_variants = trace_normalize_code(spark, data_dir).where(
        "column_name = 'factura'"
    )
    assert collect_sorted_rows(code_variants.select("raw", "row_count")) == [
        ("A", 4),
        ("B", 2),
        ("a ", 1),
    ]


@pytest.mark.parametrize("plain_lines", [10, 100])
def test_consolidate_names_does_not_merge_distinct_product_models(spark, plain_lines):
    names = ["Cable USB"] * plain_lines + ["Cable USB C10"] * 9 + ["Cable USB C20"] * 8
    details = make_df(
        spark, [(name,) for name in (*names, "Cable USB oferta")], "producto string"
    )
    mapping = products.consolidate_names(details).select(
        "producto", "canonical_producto"
    )
    assert collect_sorted_rows(mapping) == [
        ("Cable USB C10", "Cable USB C10"),
        ("Cable USB C20", "Cable USB C20"),
        ("Cable USB oferta", "Cable USB"),
        ("Cable USB", "Cable USB"),
    ]


def test_customer_pairs_for_skewed_name_span_multiple_partitions(spark):
    rows = [("Lima", "ana torres", customer_id) for customer_id in range(400)]
    customer_names = make_df(
        spark, rows, "departamento string, name string, cliente_id int"
    )
    name_counts = customer_names.groupBy("departamento", "name").count()
    name_pairs = name_counts.selectExpr(
        "departamento", "name AS text_a", "name AS text_b"
    )
    pairs_per_partition = (
        customers._expand_to_customer_pairs(customer_names, name_counts, name_pairs)
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in pairs_per_partition.collect()]
    assert sum(counts) == 400 * 400 and max(counts) < 0.6 * sum(counts)


def test_audit_sample_selects_rows_with_lowest_hashes(spread_spark):
    invoices = spread_spark.range(20_001).selectExpr(
        "string(id) AS factura",
        "'x' AS tipo_compra",
        "'y' AS estado",
        "date(NULL) AS fecha_orden",
    )
    expected = invoices.orderBy(xxhash64(lit(42), "factura")).limit(401)
    assert collect_sorted_rows(
        draw_audit_sample(invoices).drop("stratum_size")
    ) == collect_sorted_rows(expected)


def test_chunked_status_history_shuffles_rows_once(spread_spark, awkward_dir):
    plan_tree = get_physical_plan(
        plans.order_status_history(spread_spark, awkward_dir)
    ).split("\n\n")[0]
    assert plan_tree.count(" Exchange") == 1
    assert (
        plan_tree.count("Scan ExistingRDD") - plan_tree.count("BroadcastExchange") == 1
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert spark.read.parquet(file).count() == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(file)
