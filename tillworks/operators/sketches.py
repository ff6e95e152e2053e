"""Approximate aggregates from fixed-size sketches, for tables too large to count or sort exactly.

Each task summarises its own partition and only the sketches are shuffled, so skewed keys, such as
a state or seller with a third of the data, cost no more than any other key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import explode_records, literal, aliased_columns
from tillworks.operators.frames import with_running_total

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Merge sketches within shards first, so that no single task has to merge every partition's sketch.
_SHARD = "spark_partition_id() % 128 AS shard"


def active_buyers(report: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count orders and estimate distinct buyers by state and year; null keys mark the totals.

    Totals merge the per-group HyperLogLog sketches, so a buyer in several groups is counted once.
    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``: 0.6% by default.
    """
    group_cols = ("customer_state", "order_year")
    sketch = f"hll_sketch_agg(xxhash64(customer_unique_id), {literal(precision_bits)})"
    estimate = "hll_sketch_estimate(hll_union_agg(buyers))"
    return (
        report.filter(
            " AND ".join(
                f"{c} IS NOT NULL" for c in ("customer_unique_id", *group_cols)
            )
        )
        .selectExpr("*", _SHARD)
        .groupBy(*group_cols, "shard")
        .agg(*aliased_columns(orders="count(*)", buyers=sketch))
        .cube(*group_cols)
        .agg(*aliased_columns(orders="sum(orders)", approx_buyers=estimate))
    )


def order_quantiles(report: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 of order value and delivery days for delivered orders, by state.

    Cents and days are discrete, so a histogram of values is small and can be merged in parallel.
    Each quantile is exact: the smallest value whose cumulative share reaches the target probability.
    """
    group_cols = ("customer_state", "metric")
    metrics = explode_records(
        {"metric": literal(column), "value": f"double({column})"}
        for column in ("total_order_value", "days_to_deliver")
    )
    histogram = (
        report.filter("is_delivered")
        .selectExpr("customer_state", metrics)
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(*aliased_columns(orders="count(*)"))
    )
    quantiles = {
        name: f"min(value) FILTER (WHERE before + orders >= {literal(probability)} * total)"
        for name, probability in QUANTILES.items()
    }
    cumulative = with_running_total(
        histogram, "orders", "value", "floor(100 * asinh(value))", group_cols
    )
    return cumulative.groupBy(*group_cols).agg(
        *aliased_columns(value_count="max(total)", **quantiles)
    )


def frequent_products_sellers(
    items: DataFrame, min_share: float = 0.004, share_error: float = 0.0005
) -> DataFrame:
    """Find products and sellers estimated to account for at least ``min_share`` of items sold.

    Each shard's frequent-items sketch includes every ID whose share exceeds ``share_error``, so the
    error in an ID's summed count is at most about ``share_error`` times the total item count.
    """
    top_k = math.ceil(1 / share_error)
    sketches_expr = explode_records(
        {
            "key_kind": literal(kind),
            "top": f"approx_top_k({column}, {top_k}, {8 * top_k})",
            "shard_items": f"count({column})",
        }
        for kind, column in (("product", "product_id"), ("seller", "seller_id"))
    )
    return (
        items.selectExpr("*", _SHARD)
        .groupBy("shard")
        .agg(F.expr(sketches_expr))
        .selectExpr("*", "sum(shard_items) OVER (PARTITION BY key_kind) AS total_items")
        .selectExpr("key_kind", "total_items", "inline(top) AS (key_value, items)")
        .groupBy("key_kind", "key_value")
        .agg(
            *aliased_columns(approx_items="sum(items)", total_items="max(total_items)")
        )
        .filter(
            f"key_value IS NOT NULL AND approx_items >= {literal(min_share)} * total_items"
        )
    )
