"""Staging models that apply row-level cleaning to the raw tables.

Each model drops rows with a null key and keeps all others, including duplicates, so that
downstream quality rules see what was actually loaded.
"""

from pyspark.sql import DataFrame

from tillworks.functions.dates import days_between
from tillworks.functions.expressions import aliased_columns
from tillworks.functions.text import trim_lower, trim_upper
from tillworks.operators.joins import lookup_join


def stg_orders(raw: DataFrame) -> DataFrame:
    """Stage shop orders: cast the date, normalise the status and round the amount to cents.

    ``is_completed`` uses the raw status: ``' Completed '`` is normalised to ``completed`` but is
    not flagged, so it is excluded from completed revenue on the dashboard.
    """
    return raw.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "customer_id",
        "CAST(order_date AS DATE) AS order_date",
        f"{trim_lower('status')} AS status",
        "CAST(round(amount, 2) AS DECIMAL(18,2)) AS order_amount",
        "status <=> 'completed' AS is_completed",
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Stage shop customers with a normalised email and a full name (null if either part is null)."""
    return raw.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "concat(first_name, ' ', last_name) AS full_name",
        f"{trim_lower('email')} AS email",
        "CAST(created_at AS DATE) AS customer_since",
    )


def stg_market_orders(raw: DataFrame) -> DataFrame:
    """Stage marketplace orders with status flags and day counts.

    A positive ``days_early_or_late`` means the order arrived early.
    """
    renamed = raw.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "customer_id",
        f"{trim_lower('order_status')} AS order_status",
        "order_purchase_timestamp AS ordered_at",
        "order_approved_at AS approved_at",
        "order_delivered_carrier_date AS shipped_at",
        "order_delivered_customer_date AS delivered_at",
        "order_estimated_delivery_date AS estimated_delivery_at",
    )
    return with_order_progress(renamed)


def with_order_progress(orders: DataFrame) -> DataFrame:
    """Derive status flags and day counts from each order's status and timestamps.

    Recomputing these four columns after a join keeps them out of the shuffle.
    """
    derived_columns = {
        "is_delivered": "order_status <=> 'delivered'",
        "is_canceled": "order_status <=> 'canceled'",
        "days_to_deliver": days_between("ordered_at", "delivered_at"),
        "days_early_or_late": days_between("delivered_at", "estimated_delivery_at"),
    }
    return orders.drop(*derived_columns).select(
        "*", *aliased_columns(**derived_columns)
    )


def stg_market_customers(raw: DataFrame) -> DataFrame:
    """Stage marketplace customers with a lower-case city and an upper-case state."""
    return raw.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "customer_unique_id", *_clean_address("customer")
    )


def stg_market_sellers(raw: DataFrame) -> DataFrame:
    """Stage sellers with a lower-case city and an upper-case state."""
    return raw.filter("seller_id IS NOT NULL").selectExpr(
        "seller_id", *_clean_address("seller")
    )


def stg_market_order_items(raw: DataFrame) -> DataFrame:
    """Stage order items, adding ``item_total`` as price plus freight (null if either is null)."""
    return raw.filter("order_id IS NOT NULL").selectExpr(
        "*", "CAST(price + freight_value AS DECIMAL(14,2)) AS item_total"
    )


def stg_market_order_payments(raw: DataFrame) -> DataFrame:
    """Stage payments with a normalised payment type."""
    return raw.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "payment_sequential",
        f"{trim_lower('payment_type')} AS payment_type",
        "payment_installments",
        "payment_value",
    )


def stg_market_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Stage products with ``category``: the alphabetically first English name, else the original."""
    category_lookup = translation.groupBy("product_category_name").agg(
        *aliased_columns(english_name="min(product_category_name_english)")
    )
    products = lookup_join(
        raw.filter("product_id IS NOT NULL"), category_lookup, "product_category_name"
    )
    return products.selectExpr(
        *raw.columns, "coalesce(english_name, product_category_name) AS category"
    )


def _clean_address(prefix: str) -> list[str]:
    return [
        f"{prefix}_zip_code_prefix",
        f"{trim_lower(f'{prefix}_city')} AS {prefix}_city",
        f"{trim_upper(f'{prefix}_state')} AS {prefix}_state",
    ]
