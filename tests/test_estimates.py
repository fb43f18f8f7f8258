"""Sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.support import collect_sorted_rows, run_sql
from tillhouse.feeds import Feeds
from tillhouse.plain_sql import expand_includes
from tillhouse.quality import jobs as quality
from tillhouse.quality.anomalies import draw_audit_sample
from tillhouse.reports import jobs as reports
from tillhouse.reports.prices import price_index


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_includes(sql), data_dir).to_pylist()
    ]


def test_heavy_join_keys_within_error_bounds(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT name, value, count(*)
        FROM {{lines}} UNPIVOT (value FOR name IN (factura, producto)) GROUP BY ALL""",
        data_dir,
    )
    exact_counts = {(column, value): count for column, value, count in exact_rows}
    total = Feeds(spark, data_dir).raw_details.count()
    estimates = {
        (row[0], row[1]): row
        for row in quality.heavy_join_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.004 * total and row.total_lines == total
        assert abs(row.estimated_lines - exact_counts[key]) <= 0.001 * total


def test_approx_distinct_customers_within_error_bounds(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT coalesce(month, 'ALL') m, coalesce(tipo_compra, 'ALL') t,
            count(*), count(DISTINCT cliente_id)
        FROM (SELECT *, strftime(fecha_orden, '%Y-%m') AS month FROM {{purchases}})
        WHERE cliente_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (month, tipo_compra)""",
        data_dir,
    )
    estimates = sorted(
        collect_sorted_rows(reports.approx_distinct_customers(spark, data_dir))
    )
    assert [row[:3] for row in estimates] == sorted(row[:3] for row in exact_rows)
    for (*_, estimate), (*_, exact_count) in zip(estimates, sorted(exact_rows)):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_invoice_quantiles_within_error_bounds(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for *group, amount in query_exact_rows(
        """SELECT tipo_compra, departamento, amount FROM {{invoice_totals}}
        WHERE estado <> 'Cancelado' ORDER BY amount""",
        data_dir,
    ):
        amounts_by_group[tuple(group)].append(amount)
    result = reports.approx_invoice_quantiles(spark, data_dir).collect()
    group_sizes = {group: len(amounts) for group, amounts in amounts_by_group.items()}
    assert {row[:2]: row.invoices for row in result} == group_sizes
    for row in result:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.01) * row.invoices))
            max_rank = math.ceil((quantile + 0.01) * row.invoices)
            assert estimate in amounts_by_group[row[:2]][min_rank - 1 : max_rank]


def test_audit_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, spread_spark, data_dir
):
    strata = defaultdict(list)
    for *stratum, invoice in query_exact_rows(
        "SELECT tipo_compra, estado, factura FROM {{latest_purchases}} ORDER BY factura",
        data_dir,
    ):
        strata[tuple(stratum)].append(invoice)
    sample = collect_sorted_rows(quality.stratified_audit_sample(spark, data_dir))
    for stratum, invoices in strata.items():
        sampled_ids = {
            row[0] for row in sample if row[1:3] == stratum and row[4] == len(invoices)
        }
        assert len(sampled_ids) == math.ceil(len(invoices) / 50) and sampled_ids <= set(
            invoices
        )
        if len(sampled_ids) >= 200:
            lower_half_ids = sampled_ids.intersection(invoices[: len(invoices) // 2])
            assert 0.35 <= len(lower_half_ids) / len(sampled_ids) <= 0.65

    shuffled = Feeds(spread_spark, data_dir).latest_purchases.repartition(7)
    assert collect_sorted_rows(draw_audit_sample(shuffled)) == sample
    assert collect_sorted_rows(draw_audit_sample(shuffled, seed=1)) != sample


def test_price_index_matrix_and_join_solvers_match(spark, sample_dir):
    details = Feeds(spark, sample_dir).details
    matrix_rows, join_rows = (
        collect_sorted_rows(price_index(details, 2, months)) for months in (120, 1)
    )
    assert [row[:3] for row in matrix_rows] == [row[:3] for row in join_rows]
    assert [row[3] for row in matrix_rows] == pytest.approx(
        [row[3] for row in join_rows]
    )
