"""Training examples for the predictive models, one row per order or per buyer."""

from datetime import date

from pyspark.sql import DataFrame

from tillworks.domain import DELIVERY_DAYS_RANGE
from tillworks.functions.dates import days_between
from tillworks.functions.expressions import (
    first_row_by,
    literal,
    aliased_columns,
    in_range,
)
from tillworks.functions.numbers import to_money
from tillworks.operators.frames import deduplicate_by_key
from tillworks.operators.joins import lookup_join
from tillworks.operators.learning import Features

RETURN_WINDOW_DAYS = 180


def _log1p_expr(expr: str) -> str:
    """Build a ``log1p`` expression that clips negative inputs to zero and preserves nulls."""
    return f"log1p(if({expr} < 0, 0, {expr}))"


# Purchase-time features only, to avoid leakage: no status, and no approval, carrier or delivery time.
DELIVERY_FEATURES = Features(
    label="log1p(actual_days)",
    categories={
        "customer_state": "customer_state",
        "seller": "seller_id",
        "month": "month(ordered_at)",
    },
    numbers={
        "promised_days": _log1p_expr(
            days_between("ordered_at", "estimated_delivery_at")
        ),
        "same_state": "int(customer_state = first_state AND customer_state = last_state)",
        "zip_distance": _log1p_expr(
            "greatest(customer_zip - low_zip, high_zip - customer_zip) / 1000"
        ),
        "freight_per_item": _log1p_expr("freight_per_item"),
        "weight": _log1p_expr("weight_g"),
        "sellers": "int(several_sellers)",
        "items": "log(items)",
    },
)

# Use only the first order. Features that depend on later orders, such as segment, leak the label.
RETURN_FEATURES = Features(
    label="double(came_back)",
    categories={
        "category": "primary_category",
        "customer_state": "customer_state",
        "payment_type": "primary_payment_type",
    },
    numbers={
        "order_value": _log1p_expr("total_order_value"),
        "delivery_days": _log1p_expr("days_to_deliver"),
        "late": "int(days_early_or_late < 0)",
    },
)

RFM_FEATURES = {
    "recency": "recency_days",
    "frequency": "log(order_count)",
    "monetary": _log1p_expr("spend"),
}


def build_delivery_examples(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return delivered orders with the ``actual_days`` target and their purchase-time attributes.

    Orders that are duplicated in staging or have an out-of-range delivery time are excluded.
    Items are aggregated per order: weights are summed, distance is to the farthest seller, and
    ``seller_id`` is the heaviest item's seller. ``products`` and ``sellers`` are dimension tables.
    """
    is_valid_delivery = (
        f"is_delivered AND {in_range('days_to_deliver', *DELIVERY_DAYS_RANGE)}"
    )
    examples = (
        orders.groupBy("order_id")
        .agg(
            *aliased_columns(
                actual_days=f"if(count(*) = 1, max(if({is_valid_delivery}, days_to_deliver, NULL)), NULL)",
                customer_id="max(customer_id)",
                ordered_at="max(ordered_at)",
                estimated_delivery_at="max(estimated_delivery_at)",
            )
        )
        .filter("actual_days IS NOT NULL")
    )
    items = lookup_join(
        items, products.select("product_id", "product_weight_g"), "product_id"
    )
    items = lookup_join(items, _select_locations(sellers, "seller"), "seller_id")
    item_aggregates = items.groupBy("order_id").agg(
        *aliased_columns(
            items="count(*)",
            freight_per_item="avg(double(freight_value))",
            weight_g="sum(product_weight_g)",
            seller_id=f"{first_row_by('-bigint(product_weight_g)', 'seller_id')}.seller_id",
            several_sellers="min(seller_id) <> max(seller_id)",
            first_state="min(seller_state)",
            last_state="max(seller_state)",
            low_zip="min(seller_zip)",
            high_zip="max(seller_zip)",
        )
    )
    customer_locations = deduplicate_by_key(
        customers, "customer_id", "customer_state", "customer_zip_code_prefix"
    )
    examples = examples.join(item_aggregates, "order_id", "left")
    return lookup_join(
        examples, _select_locations(customer_locations, "customer"), "customer_id"
    )


def label_first_orders(
    report: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Return each buyer's first order, with ``came_back`` set if they reordered within the window."""
    buyer_key = "customer_unique_id"
    orders = report.filter(f"{buyer_key} IS NOT NULL AND ordered_at IS NOT NULL")
    first_orders = deduplicate_by_key(
        orders,
        buyer_key,
        "ordered_at",
        "order_id",
        "primary_category",
        "customer_state",
        "primary_payment_type",
        "total_order_value",
        "days_to_deliver",
        "days_early_or_late",
    )
    first_order_lookup = first_orders.selectExpr(
        buyer_key, "order_id AS first_id", "ordered_at AS first_at"
    )
    within_window = (
        f"{days_between('first_at', 'ordered_at')} <= {literal(window_days)}"
    )
    labels = (
        lookup_join(orders, first_order_lookup, buyer_key, "inner")
        .groupBy(buyer_key)
        .agg(
            *aliased_columns(
                came_back=f"bool_or(order_id <> first_id AND {within_window})"
            )
        )
    )
    return first_orders.join(labels, buyer_key)


def compute_buyer_rfm(report: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, distinct order count and total spend for each buyer with a dated order."""
    orders = (
        report.filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", "order_id")
        .agg(
            *aliased_columns(
                value="max(total_order_value)", ordered_at="max(ordered_at)"
            )
        )
    )
    return (
        orders.groupBy("customer_unique_id")
        .agg(
            *aliased_columns(
                recency_days=days_between("max(ordered_at)", literal(as_of)),
                order_count="count(*)",
                spend=to_money("sum(value)"),
            )
        )
        .filter("recency_days IS NOT NULL")
    )


def _select_locations(df: DataFrame, entity: str) -> DataFrame:
    zip_expr = f"bigint(try_cast({entity}_zip_code_prefix AS INT)) AS {entity}_zip"
    return df.selectExpr(f"{entity}_id", f"{entity}_state", zip_expr)
