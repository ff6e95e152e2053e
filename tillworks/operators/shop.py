"""Shop dashboard queries over the order fact table; the metrics also accept weighted rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.domain import SHOP_STATUSES
from tillworks.functions.expressions import is_in, aliased_columns
from tillworks.functions.numbers import to_money
from tillworks.operators.frames import combine_summaries
from tillworks.operators.weights import count_rows, sum_rows, with_row_weight

_TOTALS = {"orders": count_rows(), "revenue": to_money(sum_rows("order_amount"))}

# Revenue uses the is_completed flag, while the counts use the normalised status.
_KPIS = {
    "total_orders": count_rows(),
    "total_revenue": to_money(
        f"coalesce({sum_rows('if(is_completed, order_amount, 0)')}, 0)"
    ),
    "completed_orders": count_rows("status = 'completed'"),
    "cancelled_orders": count_rows("status = 'cancelled'"),
}

# A null status counts as invalid here, unlike in the quality rules.
_ISSUES = {
    "null_order_ids": count_rows("order_id IS NULL"),
    "null_customers": count_rows("customer_name IS NULL"),
    "invalid_amounts": count_rows("order_amount < 0"),
    "invalid_statuses": count_rows(f"{is_in('status', SHOP_STATUSES)} IS NOT TRUE"),
}


def raw_order_count(raw_orders: DataFrame) -> DataFrame:
    """Return one row with the source order count before cleaning."""
    return raw_orders.agg(*aliased_columns(raw_order_count="count(*)"))


def compute_order_kpis(fact: DataFrame) -> DataFrame:
    """Return one row with completed revenue and total, completed and cancelled order counts."""
    return with_row_weight(fact).agg(*aliased_columns(**_KPIS))


def count_order_issues(fact: DataFrame) -> DataFrame:
    """Return one row counting null IDs, null customers, negative amounts and invalid statuses."""
    return with_row_weight(fact).agg(*aliased_columns(**_ISSUES))


def build_shop_summary(raw_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with the raw order count, the KPIs and the issue counts."""
    metrics = with_row_weight(fact).agg(*aliased_columns(**_KPIS, **_ISSUES))
    return combine_summaries(raw_order_count(raw_orders), metrics)


def revenue_by_status(fact: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by normalised status, keeping null as its own group."""
    return with_row_weight(fact).groupBy("status").agg(*aliased_columns(**_TOTALS))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate daily orders and revenue across all statuses, sorted by date with nulls last."""
    daily_totals = (
        with_row_weight(fact).groupBy("order_date").agg(*aliased_columns(**_TOTALS))
    )
    return daily_totals.orderBy(F.asc_nulls_last("order_date"))


def order_listing(fact: DataFrame) -> DataFrame:
    """Return all orders with the columns shown on the dashboard."""
    return fact.select(
        "order_id",
        "order_date",
        "customer_name",
        "status",
        "order_amount",
        "is_completed",
    )
