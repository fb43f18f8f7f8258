"""Models beat their naive baselines on held-out data, with no leakage from after the cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lower, when

from tests.support import make_df, collect_sorted_rows, run_sql, write_feeds
from tillhouse.feeds import Feeds
from tillhouse.matching import jobs as matching
from tillhouse.models import forecast, jobs, orders, recommendations, segments
from tillhouse.plain_sql import expand_includes
from tillhouse.session import clone_session

CUTOFF = jobs.DEFAULT_CUTOFF


def table(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expand_includes(sql), data_dir).to_pandas()


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_cancellation_risk(spark, data_dir):
    invoices = table(
        "SELECT * FROM {{latest_purchases}} WHERE fecha_orden IS NOT NULL", data_dir
    )
    is_closed = invoices.estado.isin(["Cancelado", "Entregado"])
    train_df = invoices[(invoices.fecha_orden < CUTOFF) & is_closed]
    scored_df = jobs.cancellation_risk(spark, data_dir).toPandas()
    assert sorted(scored_df.factura) == sorted(
        invoices[invoices.fecha_orden >= CUTOFF].factura
    )

    labeled_df = scored_df.dropna()
    y_true = labeled_df.cancelled.to_numpy(bool)
    y_prob = labeled_df.probability.to_numpy()
    auc = (labeled_df.probability.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (
        ~y_true
    ).sum()

    def log_loss(predicted) -> float:
        return -np.log(np.where(y_true, predicted, 1 - predicted)).mean()

    assert auc >= 0.7
    assert log_loss(y_prob) < log_loss((train_df.estado == "Cancelado").mean())


def test_delivery_days(spark, data_dir):
    median_days = table(
        """SELECT median(fecha_entrega - fecha_orden) FROM {{latest_purchases}}
        WHERE estado = 'Entregado' AND fecha_orden < DATE '2025-03-01'
            AND fecha_entrega - fecha_orden BETWEEN 0 AND 60""",
        data_dir,
    ).iloc[0, 0]
    labeled_df = jobs.delivery_days_estimate(spark, data_dir).toPandas().dropna()
    mae = (labeled_df.actual_days - labeled_df.predicted_days).abs().mean()
    assert mae <= 0.75 * (labeled_df.actual_days - median_days).abs().mean()


@pytest.mark.parametrize(
    "model, top", [(orders.cancellation_risk, 1), (orders.delivery_days, 60)]
)
def test_order_models_avoid_leakage_and_handle_empty_training_set(
    spark, awkward_dir, model, top
):
    invoices = Feeds(spark, awkward_dir).latest_purchases
    masked_status = when(col("fecha_orden") >= CUTOFF, "Creado").otherwise(
        col("estado")
    )
    full_preds = collect_sorted_rows(model(invoices, CUTOFF))
    masked_preds = collect_sorted_rows(
        model(invoices.withColumn("estado", masked_status), CUTOFF)
    )
    assert [row[2] for row in full_preds] == pytest.approx(
        [row[2] for row in masked_preds], abs=1e-4
    )
    untrained_preds = collect_sorted_rows(model(invoices, date(1800, 1, 1)))
    assert full_preds and all(
        0 <= row[2] <= top for row in full_preds + untrained_preds
    )


def test_segments(spark, data_dir):
    customers = jobs.customer_segments(spark, data_dir).toPandas()
    rfm = customers[["recency_days", "frequency", "monetary"]].astype(float)
    features = np.log1p(rfm.clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    within_cluster_sq_distances = sq_distances[
        np.arange(len(features)), customers.segment
    ]
    assert within_cluster_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()


def test_segments_with_fewer_points_than_clusters(spark):
    rows = [(1, 5, 1, -3), (2, 5, 1, 0), (3, 5, 9, 100)]
    ddl = "cliente_id int, recency_days int, frequency long, monetary long"
    customers = make_df(spark, rows, ddl)
    assert [
        row[-1] for row in collect_sorted_rows(segments.customer_segments(customers))
    ] == [0, 0, 1]
    assert collect_sorted_rows(
        segments.customer_segments(customers.where("cliente_id = 1"))
    ) == [(*rows[0], 0)]


def get_purchases_and_recommendations(spark, data_dir):
    sales = table(
        """SELECT DISTINCT cliente_id, producto, fecha_orden < DATE '2025-03-01' AS is_history
        FROM {{sales}}
        WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL AND producto <> ''""",
        data_dir,
    )
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(dict)
    for customer, product, is_history in sales.itertuples(index=False):
        (history if is_history else holdout)[customer].add(product)
    for customer, rank, product in jobs.product_recommendations(
        spark, data_dir
    ).collect():
        recs[customer][rank] = product

    catalogue = set().union(*history.values())
    assert recs.keys() <= history.keys()
    for customer, purchased in history.items():
        expected_count = min(10, len(catalogue) - len(purchased))
        assert sorted(recs[customer]) == list(range(1, expected_count + 1))
        products = set(recs[customer].values())
        assert (
            len(products) == expected_count
            and products <= catalogue
            and not products & purchased
        )
    return history, holdout, recs


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    history, holdout, recs = get_purchases_and_recommendations(spark, large_sample_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    model_hits = baseline_hits = 0
    for customer, purchased in history.items():
        model_hits += bool(holdout[customer].intersection(recs[customer].values()))
        candidates = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ]
        baseline_hits += bool(holdout[customer].intersection(candidates[:10]))
    assert model_hits > baseline_hits


def test_recommendations_handle_few_candidates_and_ignore_holdout_orders(
    spread_spark, awkward_dir
):
    _, _, recs = get_purchases_and_recommendations(spread_spark, awkward_dir)
    feeds = Feeds(spread_spark, awkward_dir)
    train_df = feeds.purchases.where(col("fecha_orden") < CUTOFF)
    train_only_recs = recommendations.recommend_products(
        train_df, feeds.details, CUTOFF
    )
    expected = {
        (customer, *entry)
        for customer, entries in recs.items()
        for entry in entries.items()
    }
    assert set(collect_sorted_rows(train_only_recs)) == expected


def test_new_product_categories(spark, data_dir):
    products = jobs.new_product_categories(spark, data_dir).toPandas()
    expected = table(
        """WITH l AS (
            SELECT producto, nullif(categoria, '') AS c, received_at
            FROM {{lines}} WHERE producto <> ''
        )
        SELECT producto, first(c ORDER BY c IS NULL, n DESC, c) AS stated
        FROM (SELECT producto, c, count(*) AS n, min(received_at) AS seen FROM l GROUP BY ALL)
        GROUP BY producto HAVING min(seen) >= DATE '2025-01-01'""",
        data_dir,
    )
    actual = dict(zip(products.producto, products.stated_categoria))
    assert actual == dict(zip(expected.producto, expected.stated))
    assert products.predicted_categoria.notna().all()
    labeled_df = products.dropna()
    assert (labeled_df.stated_categoria == labeled_df.predicted_categoria).mean() >= 0.9


def test_demand_forecast(spark, large_sample_dir):
    demand = table(
        """SELECT categoria, fecha_orden AS day, CAST(sum(unidades) AS BIGINT) AS units
        FROM {{sales}} WHERE unidades > 0 AND categoria IS NOT NULL
            AND fecha_orden BETWEEN DATE '2024-01-01' AND DATE '2025-06-01' GROUP BY ALL""",
        large_sample_dir,
    )
    history = demand[demand.day <= date(2025, 5, 4)]
    recent_mean = (
        history[history.day > date(2025, 4, 6)].groupby("categoria").units.sum() / 28
    )
    forecasts = jobs.demand_forecast(spark, large_sample_dir).toPandas()
    result = forecasts.merge(demand, "left", ["categoria", "day"])
    assert dict(result.groupby("categoria").day.nunique()) == dict.fromkeys(
        history.categoria, 28
    )
    assert (result.actual_units == result.units.fillna(0)).all()
    baseline = result.categoria.map(recent_mean).fillna(0)
    total_abs_error = (result.actual_units - result.forecast_units).abs().sum()
    assert total_abs_error < (result.actual_units - baseline).abs().sum()


def test_forecast_ignores_orders_after_training_window(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    train_end = date(2024, 3, 20)

    def run_forecast(purchases) -> list[tuple]:
        forecast_df = forecast.forecast_demand(
            purchases, feeds.details, date(2024, 1, 1), train_end, 28
        )
        return collect_sorted_rows(forecast_df.drop("actual_units"))

    full_preds = run_forecast(feeds.purchases)
    assert full_preds == run_forecast(
        feeds.purchases.where(col("fecha_orden") <= train_end)
    )
    assert all(0 <= row[2] < float("inf") for row in full_preds)


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    normal_purchase = {
        "tipo_cliente": "Minorista",
        "departamento": "Lima",
        "vendedor": "Eva",
        "metodo_pago": "Efectivo",
    }
    normal_line = {"unidades": "1", "precio_unitario": "9"}
    purchase_anomalies = {
        "seller": {"vendedor": "Luis"},
        "payment": {"metodo_pago": "Vales"},
        "gap": {"vendedor": None},
    }
    line_anomalies = {
        "amount": {"precio_unitario": "9000"},
        "units": {"unidades": "90", "precio_unitario": "0.1"},
        "offers": {"oferta_id": "3"},
    }
    invoices = [*purchase_anomalies, *line_anomalies, *map(str, range(200))]

    def make_rows(defaults: dict, overrides: dict) -> list[dict]:
        return [
            {**defaults, "factura": name, **overrides.get(name, {})}
            for name in invoices
        ]

    purchases = make_rows(normal_purchase, purchase_anomalies)
    lines = make_rows(normal_line, line_anomalies)
    data_dir = write_feeds(
        tmp_path, {"store_purchases": purchases, "purchase_details": lines}
    )
    scores = jobs.suspicious_purchase_scores(spark, data_dir)
    assert scores.count() == len(invoices)
    flagged = scores.where("score > 1").select(lower("factura"), "main_reason")
    features = ("amount", "offers", "payment", "seller", "units")
    assert collect_sorted_rows(flagged) == [(feature, feature) for feature in features]


def test_product_names_are_consolidated_without_merging_products(
    spark, spread_spark, tmp_path
):
    kettle = "Tetera Ñandú K10"
    other_kettle = "Tetera Ñandú K11"
    expected = {
        kettle: (kettle, "canonical", 20),
        other_kettle: (other_kettle, "canonical", 2),
        "TETERA NANDU K10": (kettle, "restyled", 3),
        f"{kettle} 🎁": (kettle, "restyled", 1),
        f"{kettle} | 2 unid.": (kettle, "lengthened", 2),
        f"{kettle} | 2 unid. " + "con tapa " * 300 + "roja": (kettle, "lengthened", 1),
        "Tetra Ñandú K10": (kettle, "misspelt", 1),
        "Tetra Ñandú K10 azul": (kettle, "lengthened", 1),
        "Tetera": ("Tetera", "canonical", 50),
        "Gorra Sol": ("Gorra Sol", "canonical", 4),
        "Gorro Sol": ("Gorro Sol", "canonical", 5),
        "🎁": ("🎁", "canonical", 1),
    }
    names = [name for name, (*_, count) in expected.items() for _ in range(count)] + [
        None,
        " ",
    ]
    data_dir = write_feeds(
        tmp_path, {"purchase_details": [{"producto": name} for name in names]}
    )
    for session in (spark, spread_spark):
        mapping = collect_sorted_rows(
            matching.product_name_consolidation(session, data_dir)
        )
        assert {row[0]: row[1:] for row in mapping} == expected


def test_long_product_names_are_classified_without_large_broadcast(spark, tmp_path):
    known_categories = {
        "Tetera Sol": "Hogar",
        "Gorra Sol": "Moda",
        "Gorra Luna": "Moda",
    }
    lines = [
        {"producto": name, "categoria": category, "received_at": datetime(2024, 5, 1)}
        for name, category in known_categories.items()
    ]
    # Synthetic product names that contain a full product description.
    new_names = [
        f"Tetera {number} " + "con tapa " * 900 + "roja" for number in range(12)
    ]
    lines += [{"producto": name} for name in new_names]
    session = clone_session(spark, {"spark.sql.maxBroadcastTableSize": "100m"})
    result = jobs.new_product_categories(
        session, write_feeds(tmp_path, {"purchase_details": lines})
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        (name, None, "Hogar") for name in new_names
    )
