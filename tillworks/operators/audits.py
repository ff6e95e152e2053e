"""Data quality audits: column profiles, order anomalies, duplicate keys and orphan records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.functions.expressions import (
    explode_records,
    identifier,
    literal,
    aliased_columns,
)
from tillworks.functions.numbers import mean
from tillworks.operators.frames import aggregate_grouping_sets

CRITICAL_COLUMNS = ("order_id", "customer_id", "ordered_at", "total_order_value")
CODED_COLUMNS = (
    "order_status",
    "delivery_speed_tier",
    "customer_segment",
    "primary_payment_type",
)

# Foreign key relationships as (child table, join key, parent table).
RELATIONSHIPS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_market_orders", "customer_id", "raw_market_customers"),
    ("raw_market_order_items", "order_id", "raw_market_orders"),
    ("raw_market_order_items", "product_id", "raw_market_products"),
    ("raw_market_order_items", "seller_id", "raw_market_sellers"),
    ("raw_market_order_payments", "order_id", "raw_market_orders"),
    ("raw_market_products", "product_category_name", "raw_market_category_translation"),
)

_ORDER_AUDIT_COLUMNS = (
    "order_id",
    "order_status",
    "total_items",
    "total_freight",
    "total_order_value",
)
_NON_POSITIVE = "total_order_value <= 0"
_FREIGHT_EXCEEDS_VALUE = "total_freight > total_order_value"


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's position, type and null count, optionally limited to ``columns``."""
    return df.selectExpr(
        explode_records(
            {
                "column_name": literal(name),
                "ordinal": str(ordinal),
                "data_type": literal(data_type),
                "row_count": "count(*)",
                "null_count": f"count(*) - count({identifier(name)})",
            }
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
            if columns is None or name in columns
        )
    )


def compute_value_distribution(
    report: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Count orders per distinct value, including null, in each of ``columns``."""
    value_counts = aggregate_grouping_sets(
        report, {column: [column] for column in columns}, {"orders": "count(*)"}
    )
    value_expr = f"coalesce({', '.join(f'string({column})' for column in columns)})"
    return value_counts.selectExpr(
        "breakdown AS column_name", f"{value_expr} AS column_value", "orders"
    )


def compute_delivery_day_stats(report: DataFrame) -> DataFrame:
    """Return one row with the mean and maximum delivery time of delivered orders."""
    return report.filter("is_delivered").agg(
        *aliased_columns(
            avg_days=mean("days_to_deliver", 1), max_days="max(days_to_deliver)"
        )
    )


def find_non_positive_orders(report: DataFrame) -> DataFrame:
    """Return orders with a zero or negative value, including those without items."""
    return report.filter(_NON_POSITIVE).select(*_ORDER_AUDIT_COLUMNS)


def find_freight_anomalies(report: DataFrame) -> DataFrame:
    """Return orders whose freight exceeds their total value, which implies a negative price."""
    return report.filter(_FREIGHT_EXCEEDS_VALUE).select(*_ORDER_AUDIT_COLUMNS)


def order_value_anomalies(report: DataFrame) -> DataFrame:
    """Return orders with a non-positive value or freight above their value, with a flag for each."""
    return report.selectExpr(
        *_ORDER_AUDIT_COLUMNS,
        f"{_NON_POSITIVE} AS non_positive",
        f"{_FREIGHT_EXCEEDS_VALUE} AS freight_exceeds_value",
    ).filter("non_positive OR freight_exceeds_value")


def audit_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row counting null keys, exact duplicates and keys with conflicting versions.

    Rows with a null key are counted but excluded from the duplicate metrics. Partial aggregation
    combines duplicates before the first shuffle and versions before the second, so a hot key does
    not cause skew.
    """
    versions = df.groupBy(*df.columns).agg(*aliased_columns(_copies="count(*)"))
    key_counts = versions.groupBy(*key_columns).agg(
        *aliased_columns(_rows="sum(_copies)", _versions="count(*)")
    )
    key_not_null = " AND ".join(
        f"{identifier(column)} IS NOT NULL" for column in key_columns
    )
    metrics = {
        "row_count": "sum(_rows)",
        "null_key_rows": f"sum(_rows) FILTER (WHERE NOT ({key_not_null}))",
        "distinct_keys": f"count_if({key_not_null})",
        "exact_copies": f"sum(_rows - _versions) FILTER (WHERE {key_not_null})",
        "conflicting_keys": f"count_if({key_not_null} AND _versions > 1)",
        "max_rows_per_key": f"max(_rows) FILTER (WHERE {key_not_null})",
    }
    return key_counts.agg(
        *aliased_columns(
            **{name: f"coalesce({expr}, 0)" for name, expr in metrics.items()}
        )
    )


def audit_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting ``child`` rows whose ``key`` is null or missing from ``parent``.

    Uses a union and an aggregation by key instead of a join to avoid skew from hot keys.
    """
    key_expr = f"{identifier(key)} AS value"
    all_keys = child.selectExpr(key_expr, "true AS is_child").union(
        parent.selectExpr(key_expr, "false")
    )
    key_counts = all_keys.groupBy("value").agg(
        *aliased_columns(
            children="count_if(is_child)",
            orphaned="bool_and(is_child) AND value IS NOT NULL",
        )
    )
    return key_counts.agg(
        *aliased_columns(
            child_rows="coalesce(sum(children), 0)",
            null_keys="coalesce(sum(children) FILTER (WHERE value IS NULL), 0)",
            orphan_rows="coalesce(sum(children) FILTER (WHERE orphaned), 0)",
            orphan_keys="count_if(orphaned)",
        )
    )


def reconcile_payments(
    fact: DataFrame, payments: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return unpaid orders, payment mismatches above ``tolerance`` and orphan payments."""
    order_totals = fact.groupBy("order_id").agg(
        *aliased_columns(total_order_value="max(total_order_value)")
    )
    finding_expr = f"""CASE
        WHEN total_order_value IS NULL THEN 'no_order'
        WHEN total_payment_value IS NULL THEN 'unpaid'
        WHEN difference < -{literal(tolerance)} THEN 'underpaid'
        WHEN difference > {literal(tolerance)} THEN 'overpaid'
    END"""
    return (
        order_totals.join(
            payments.select("order_id", "total_payment_value"), "order_id", "full"
        )
        .selectExpr("*", "total_payment_value - total_order_value AS difference")
        .selectExpr("*", f"{finding_expr} AS finding")
        .filter("finding IS NOT NULL")
    )
