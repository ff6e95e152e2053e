"""Performance trends for buyers, categories, payment methods and sellers."""

from pyspark.sql import DataFrame

from tillworks.functions.dates import month_index, month_start
from tillworks.functions.expressions import aliased_columns
from tillworks.functions.numbers import mean, to_money, percent
from tillworks.operators.joins import lookup_join
from tillworks.operators.measures import BASE_AGGREGATES, aggregate_by_non_null


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month``, the first day of the month of purchase."""
    return orders.selectExpr("*", f"{month_start('ordered_at')} AS order_month")


def compute_cohort_retention(report: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by the month of first order.

    Orders are first deduplicated by buyer and month, so the size of every window partition is
    bounded by the number of months.
    """
    buyer_months = (
        with_order_month(report)
        .filter("customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL")
        .select("customer_unique_id", "order_month")
        .distinct()
        .selectExpr(
            "order_month",
            "min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month",
        )
    )
    return (
        buyer_months.groupBy("cohort_month", "order_month")
        .agg(*aliased_columns(active_buyers="count(*)"))
        .selectExpr(
            "cohort_month",
            f"{month_index('order_month')} - {month_index('cohort_month')} AS months_since",
            "active_buyers",
            # Every buyer is active in their first month, so the maximum equals the cohort size.
            "max(active_buyers) OVER (PARTITION BY cohort_month) AS cohort_size",
        )
        .selectExpr("*", f"{percent('active_buyers', 'cohort_size')} AS retention_pct")
    )


def compute_category_growth(report: DataFrame) -> DataFrame:
    """Compute monthly revenue, revenue rank and year-over-year growth for each category."""
    rank_window = "PARTITION BY order_month ORDER BY revenue DESC, primary_category"
    prior_year_window = (
        f"PARTITION BY primary_category ORDER BY {month_index('order_month')} "
        "RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    growth = percent("revenue - prior_revenue", "prior_revenue")
    return (
        aggregate_by_non_null(
            with_order_month(report), "primary_category", "order_month"
        )
        .selectExpr(
            "primary_category",
            "order_month",
            "orders",
            "revenue",
            f"row_number() OVER ({rank_window}) AS place",
            f"max(revenue) OVER ({prior_year_window}) AS prior_revenue",
        )
        .selectExpr("*", f"if(prior_revenue > 0, {growth}, NULL) AS growth_pct")
    )


def compute_payment_method_trend(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute orders, revenue, order share and mean instalments by month and primary payment type."""
    dated_orders = with_order_month(fact.filter("ordered_at IS NOT NULL"))
    return (
        lookup_join(dated_orders, payments, "order_id")
        .groupBy("order_month", "primary_payment_type")
        .agg(
            *aliased_columns(
                orders=BASE_AGGREGATES["orders"],
                revenue=BASE_AGGREGATES["revenue"],
                avg_installments=mean("max_installments", 1),
            )
        )
        .selectExpr("*", "sum(orders) OVER (PARTITION BY order_month) AS month_orders")
        .selectExpr(
            "order_month",
            "primary_payment_type",
            "orders",
            "revenue",
            f"{percent('orders', 'month_orders')} AS share_pct",
            "avg_installments",
        )
    )


def build_seller_delivery_scorecard(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute volume, revenue, delivery time and late order count for each seller with sales.

    An order counts once for each of its sellers. If it has duplicate staging rows, the longest
    delivery time is used, and the order is late if any of those rows is late.
    """
    has_delivery_time = "is_delivered AND days_to_deliver IS NOT NULL"
    deliveries = orders.groupBy("order_id").agg(
        *aliased_columns(
            days=f"max(if({has_delivery_time}, days_to_deliver, NULL))",
            late=f"bool_or({has_delivery_time} AND days_early_or_late < 0)",
        )
    )
    sales = (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(
            *aliased_columns(
                units="count(*)",
                value="sum(coalesce(price, 0) + coalesce(freight_value, 0))",
            )
        )
    )
    metrics = {
        "item_count": "sum(units)",
        "revenue": to_money("sum(value)"),
        "orders": "count(*)",
        "delivered_orders": "count(days)",
        "late_orders": "count_if(late)",
        "avg_days": mean("days", 1),
    }
    return (
        lookup_join(sales, deliveries, "order_id", "inner")
        .groupBy("seller_id")
        .agg(*aliased_columns(**metrics))
        .join(sellers, "seller_id", "left")
        .select("seller_id", "seller_state", *metrics)
    )
