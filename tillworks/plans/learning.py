"""Train, persist and apply the predictive models.

A model is persisted as a table of categorical level effects with the fitted MLlib model in the
same folder, so the two are published atomically. ``<name>_weights`` holds the feature coefficients,
and ``<name>_quality`` holds the evaluation metrics on held-out data.
"""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.domain import DELIVERY_DAYS_RANGE
from tillworks.functions.expressions import literal, aliased_columns
from tillworks.operators import learning
from tillworks.operators.features import (
    RFM_FEATURES,
    DELIVERY_FEATURES,
    RETURN_FEATURES,
    compute_buyer_rfm,
    build_delivery_examples,
    label_first_orders,
)
from tillworks.operators.frames import create_literal_df
from tillworks.plans.bookkeeping import utc_now
from tillworks.plans.catalog import REPORT, Catalog
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import Warehouse

DELIVERY_MODEL = "delivery_days_model"
RETURN_MODEL = "repeat_purchase_model"
BUYER_CLUSTERS = "buyer_value_clusters"

DELIVERY_INPUTS = (
    "stg_market_orders",
    "stg_market_customers",
    "stg_market_order_items",
    "dim_market_products",
    "dim_market_sellers",
)

_FITTED_SUFFIX = "_fitted"


def delivery_days_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    train_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a delivery time model on orders placed before ``train_before`` and score the rest.

    The model is linear in log days, so distance, seller and season have multiplicative effects and
    the prediction is a median, which keeps the absolute error low.
    """
    catalog = Catalog(spark, source, warehouse)
    store = catalog.store
    with ScratchSpace(spark) as scratch:
        examples = scratch.save(
            build_delivery_examples(*(catalog[name] for name in DELIVERY_INPUTS))
        )
        train_df = examples.filter(f"to_date(ordered_at) < {literal(train_before)}")
        test_df = examples.filter(f"to_date(ordered_at) >= {literal(train_before)}")
        regression = LinearRegression(solver="normal", regParam=0.001)
        _train_model(store, DELIVERY_MODEL, train_df, DELIVERY_FEATURES, regression)
        scored_df = predict_delivery_days(store, test_df)
        predictions = store.overwrite(
            "delivery_days_predictions",
            scored_df.select("order_id", "actual_days", "predicted_days"),
        )
        # An exact median is cheap here: the aggregate holds one count per distinct number of days.
        median = train_df.selectExpr("median(actual_days)").first()[0]
    metrics = aliased_columns(
        examples="count(*)",
        model_error="avg(abs(actual_days - predicted_days))",
        baseline_error=f"avg(abs(actual_days - double({literal(median)})))",
    )
    store.overwrite(f"{DELIVERY_MODEL}_quality", predictions.agg(*metrics))
    return predictions


def predict_delivery_days(store: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` using the persisted model."""
    min_days, max_days = DELIVERY_DAYS_RANGE
    days_expr = (
        f"greatest({min_days}, least({max_days}, expm1(prediction))) AS predicted_days"
    )
    scored_df = _apply_model(
        store, DELIVERY_MODEL, LinearRegressionModel, orders, DELIVERY_FEATURES
    )
    return scored_df.selectExpr(*orders.columns, days_expr)


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    train_before: date = date(2024, 1, 1),
    score_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a 180-day repeat purchase classifier on first orders and score the next cohort."""
    catalog = Catalog(spark, source, warehouse)
    store = catalog.store
    with ScratchSpace(spark) as scratch:
        buyers = scratch.save(label_first_orders(catalog[REPORT]))
        train_df = buyers.filter(f"to_date(ordered_at) < {literal(train_before)}")
        holdout_df = buyers.filter(f"to_date(ordered_at) >= {literal(train_before)}")
        test_df = holdout_df.filter(f"to_date(ordered_at) < {literal(score_before)}")
        classifier = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=25, tol=0.001
        )
        _train_model(store, RETURN_MODEL, train_df, RETURN_FEATURES, classifier)
        scores = store.overwrite(
            "repeat_purchase_scores",
            predict_repeat_purchase(store, test_df).select(
                "customer_unique_id", "came_back", "probability"
            ),
        )
    auc_df = learning.area_under_roc(scores, "came_back", "probability")
    store.overwrite(f"{RETURN_MODEL}_quality", auc_df)
    return scores


def predict_repeat_purchase(store: Warehouse, buyers: DataFrame) -> DataFrame:
    """Add each buyer's repeat purchase ``probability`` using the persisted model."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    scored_df = _apply_model(
        store, RETURN_MODEL, LogisticRegressionModel, buyers, RETURN_FEATURES
    )
    return scored_df.select(*buyers.columns, probability)


def cluster_buyers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM), and write the centroids and sizes."""
    catalog = Catalog(spark, source, warehouse)
    with ScratchSpace(spark) as scratch:
        buyers = scratch.save(
            compute_buyer_rfm(catalog[REPORT], (as_of or utc_now()).date())
        )
        points = learning.standardise(buyers, RFM_FEATURES)
        grid_cells = scratch.save(
            learning.aggregate_grid_cells(points, len(RFM_FEATURES))
        )
        clustered_df = learning.assign_clusters(points, grid_cells, clusters)
        centroid_exprs = {
            name: f"avg(point[{axis}])" for axis, name in enumerate(RFM_FEATURES)
        }
        avg_exprs = {
            f"avg_{metric}": f"double(avg({metric}))" for metric in buyers.columns[1:]
        }
        centroids = clustered_df.groupBy("cluster_id").agg(
            *aliased_columns(buyers="count(*)", **centroid_exprs, **avg_exprs)
        )
        tables = {
            BUYER_CLUSTERS: clustered_df.drop("point"),
            "buyer_cluster_centres": centroids,
        }
        return catalog.store.overwrite_all(tables)[BUYER_CLUSTERS]


def _train_model(
    store: Warehouse,
    name: str,
    examples: DataFrame,
    features: learning.Features,
    estimator: LinearRegression | LogisticRegression,
) -> None:
    spark = store.spark
    staged_effects = store.draft(
        name, learning.compute_level_effects(examples, features)
    )
    encoded_df = learning.encode(examples, features, staged_effects.rows)
    with ScratchSpace(spark) as scratch:
        train_df = scratch.save(
            encoded_df.selectExpr(f"{features.label} AS label", "point")
        )
        if train_df.isEmpty():
            # MLlib cannot fit an empty dataset, so fit a placeholder model on two zero vectors.
            zero_features = f"array_repeat(0D, {len(features.names)}) AS point"
            train_df = spark.range(2).selectExpr("id AS label", zero_features)
        model = estimator.fit(learning.with_feature_vector(train_df))
    model.save(f"{staged_effects.folder}/{_FITTED_SUFFIX}")
    store.publish(staged_effects)
    weights = (
        {"feature": feature, "weight": float(weight)}
        for feature, weight in zip(features.names, model.coefficients.toArray())
    )
    schema = "feature string, weight double"
    store.overwrite(f"{name}_weights", create_literal_df(spark, weights, schema))


def _apply_model(
    store: Warehouse,
    name: str,
    kind: type[LinearRegressionModel | LogisticRegressionModel],
    rows: DataFrame,
    features: learning.Features,
) -> DataFrame:
    model = kind.load(f"{store.latest_folder(name)}/{_FITTED_SUFFIX}")
    return model.transform(
        learning.with_feature_vector(learning.encode(rows, features, store.read(name)))
    )
