"""ML jobs still run in a Spark session where a refresh has collected row count metrics."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support import submit_selected_steps
from tillhouse.catalog import get_all_jobs
from tillhouse.plans.counting import CountingWriter


@pytest.fixture(scope="module")
def after_counting(request, spark, sample_dir, tmp_path_factory):
    session = spark.newSession()
    invoices_df = session.range(1).select(lit("A").alias("factura"))
    CountingWriter()(invoices_df, f"{tmp_path_factory.mktemp('counted')}/table")
    return submit_selected_steps(
        request, lambda name: get_all_jobs()[name](session, sample_dir).collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_risk",
        "delivery_days_estimate",
        "customer_segments",
        "product_recommendations",
    ],
)
def test_model_fits_and_predicts_in_shared_session(name, after_counting):
    assert after_counting[name].result()
