"""Measures over the wide order table, shared by all dashboards and reports.

``BASE_AGGREGATES`` are additive sums and counts, so they can be rolled up to a coarser grain.
User-facing metrics are ratios of these aggregates and are computed last. Spark prunes any
aggregates that a query does not use.
"""

from pyspark.sql import DataFrame

from tillworks.functions.expressions import aliased_columns
from tillworks.functions.numbers import to_money, percent, rounded_ratio

_DELIVERED_DAYS = "if(is_delivered, days_to_deliver, NULL)"

BASE_AGGREGATES = {
    "orders": "count(order_id)",
    "revenue": to_money("sum(total_order_value)"),
    "delivered_orders": "count_if(is_delivered)",
    "delivered_revenue": to_money("sum(if(is_delivered, total_order_value, 0))"),
    "timed_deliveries": f"count({_DELIVERED_DAYS})",
    "delivery_days": f"sum({_DELIVERED_DAYS})",
    "returning_orders": "count_if(customer_segment <> 'One Time')",
}

AVG_ORDER_VALUE = rounded_ratio("revenue", "orders", 2)
AVG_DELIVERED_VALUE = rounded_ratio("delivered_revenue", "delivered_orders", 2)
AVG_DELIVERY_DAYS = rounded_ratio("delivery_days", "timed_deliveries", 1)

# Headline revenue counts delivered orders only, while the panels count every status, so the two
# do not reconcile. Retention is a share of orders, not of buyers.
KPIS = {
    "total_orders": "orders",
    "total_revenue": to_money("delivered_revenue"),
    "avg_order_value": AVG_DELIVERED_VALUE,
    "avg_delivery_days": AVG_DELIVERY_DAYS,
    "delivery_rate": percent("delivered_orders", "orders"),
    "retention_rate": percent("returning_orders", "orders"),
}


def aggregate_by(report: DataFrame, *keys: str) -> DataFrame:
    """Compute ``BASE_AGGREGATES`` grouped by ``keys``, including null keys."""
    return report.groupBy(*keys).agg(*aliased_columns(**BASE_AGGREGATES))


def aggregate_by_non_null(report: DataFrame, *keys: str) -> DataFrame:
    """Compute ``BASE_AGGREGATES`` grouped by ``keys``, excluding rows where any key is null."""
    return aggregate_by(
        report.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), *keys
    )
