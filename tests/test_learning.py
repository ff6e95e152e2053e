from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.support import collect_as_map, connect_duckdb, collect_rows, write_source
from tillworks.operators import features
from tillworks.plans import learning, presets
from tillworks.plans.catalog import REPORT, Catalog
from tillworks.sources.warehouse import Warehouse
from tillworks.statements import build_query

LATER_DELIVERIES_SQL = """
    SELECT order_id, days_to_deliver FROM stg_market_orders
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND is_delivered
        AND days_to_deliver BETWEEN 0 AND 365 AND ordered_at >= '2024-07-01'
"""
SCORED_COHORT_SQL = """
    SELECT customer_unique_id, EXISTS (
        SELECT 1 FROM rpt_market_orders r
        WHERE r.customer_unique_id = f.customer_unique_id AND r.order_id <> f.order_id
          AND r.ordered_at::DATE - f.ordered_at::DATE <= 180)
    FROM rpt_market_orders f
    WHERE customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY ordered_at, order_id) = 1
        AND ordered_at >= '2024-01-01' AND ordered_at < '2024-07-01'
"""
BUYER_VALUES_SQL = """
    SELECT customer_unique_id, DATE '2025-01-01' - last_order_at::DATE, order_count, sum(value)
    FROM dim_market_customers
    JOIN (SELECT DISTINCT customer_unique_id, order_id, total_order_value AS value
          FROM rpt_market_orders) USING (customer_unique_id)
    WHERE last_order_at IS NOT NULL
    GROUP BY ALL
"""


def query_expected_rows(source, sql):
    with connect_duckdb(source) as connection:
        return Counter(
            connection.sql(build_query("wanted", {"wanted": sql})).fetchall()
        )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_delivery_days_model(spark, built, data):
    source, warehouse = built(data)
    predictions = learning.delivery_days_model(spark, source, warehouse)
    assert collect_rows(predictions, "order_id", "actual_days") == query_expected_rows(
        source, LATER_DELIVERIES_SQL
    )
    rows = predictions.collect()
    assert all(0 <= row.predicted_days <= 365 for row in rows)
    if data == "sample":
        metrics = (
            Warehouse(spark, warehouse).read("delivery_days_model_quality").first()
        )
        mae = np.mean([abs(row.actual_days - row.predicted_days) for row in rows])
        assert metrics.model_error == pytest.approx(mae)
        assert mae <= 0.7 * metrics.baseline_error


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_repeat_purchase_model(spark, built, data):
    source, warehouse = built(data)
    scores = learning.repeat_purchase_model(spark, source, warehouse)
    assert collect_rows(
        scores, "customer_unique_id", "came_back"
    ) == query_expected_rows(source, SCORED_COHORT_SQL)
    rows = scores.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    if data == "sample":
        positive_scores, negative_scores = (
            [r.probability for r in rows if r.came_back is label]
            for label in (True, False)
        )
        auc = (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2
        store = Warehouse(spark, warehouse)
        metrics = store.read("repeat_purchase_model_quality").first()
        assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)
        assert auc >= 0.62
        saved_model_scores = learning.predict_repeat_purchase(
            store, features.label_first_orders(store.read(REPORT))
        )
        probability_by_customer = collect_as_map(
            saved_model_scores, "customer_unique_id", "probability"
        )
        assert all(
            probability_by_customer[row.customer_unique_id] == row.probability
            for row in rows
        )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_buyer_clusters(spark, built, data):
    source, warehouse = built(data)
    buyers = presets.year_end_buyer_clusters(spark, source, warehouse)
    assert collect_rows(buyers.drop("cluster_id")) == query_expected_rows(
        source, BUYER_VALUES_SQL
    )
    rows = buyers.collect()
    labels = np.array([row.cluster_id for row in rows])
    centres = Warehouse(spark, warehouse).read("buyer_cluster_centres")
    assert collect_as_map(centres, "cluster_id", "buyers") == Counter(labels)
    assert set(labels) <= set(range(5))
    if data == "sample":
        recency, frequency, monetary = np.array(
            [row[1:4] for row in rows], dtype=float
        ).T
        points = np.column_stack(
            [recency, np.log(frequency), np.log1p(monetary.clip(min=0))]
        )
        points = (points - points.mean(0)) / points.std(0)
        within_cluster_sse = sum(
            points[labels == n].var(0).sum() * (labels == n).sum() for n in set(labels)
        )
        assert within_cluster_sse <= 0.4 * (points**2).sum()


def test_all_models_train_on_minimal_data(spark, tmp_path):
    train_order_fields = (
        "delivered",
        "2023-01-01 00:00:00",
        None,
        None,
        "2023-01-04 00:00:00",
    )
    holdout_order_fields = (
        "delivered",
        "2024-06-30 00:00:00",
        None,
        None,
        "2024-07-09 00:00:00",
    )
    source = write_source(
        tmp_path,
        raw_market_orders=[
            ("old", "c1", *train_order_fields),
            ("new", "c2", *holdout_order_fields),
        ],
        raw_market_customers=[("c1", "u1"), ("c2", "u2")],
    )
    predictions = learning.delivery_days_model(
        spark, source, train_before=date(2024, 1, 1)
    )
    assert predictions.collect() == [("new", 9, pytest.approx(3))]
    assert learning.repeat_purchase_model(spark, source).collect() == [("u2", False, 0)]
    assert collect_rows(learning.cluster_buyers(spark, source), "cluster_id") == {
        (0,): 1,
        (1,): 1,
    }


def test_training_examples_have_no_target_leakage(spark, sources):
    catalog = Catalog(spark, sources["empty"])
    deliveries = features.build_delivery_examples(
        *(catalog[name] for name in learning.DELIVERY_INPUTS)
    )
    assert not {"order_status", "approved_at", "shipped_at", "delivered_at"} & {
        *deliveries.columns
    }
    assert (
        "customer_segment" not in features.label_first_orders(catalog[REPORT]).columns
    )
