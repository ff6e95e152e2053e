"""Facts, dimensions and the wide order table, built from the staging models.

Every marketplace lookup table is first reduced to one row per key, using partial aggregation
before the shuffle. Joins therefore never fan out orders or amounts, and Spark eliminates a lookup
join from any query that uses none of its columns.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.functions.expressions import first_row_by, literal, aliased_columns
from tillworks.operators.frames import Save, deduplicate_by_key, union_all, unsaved
from tillworks.operators.joins import SaltedTable, lookup_join, lookup_join_for_buckets
from tillworks.operators.staging import with_order_progress
from tillworks.operators.weights import WEIGHT_COLUMN

REPORT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "customer_segment",
    "order_status",
    "ordered_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
    "is_delivered",
    "is_canceled",
    "days_to_deliver",
    "days_early_or_late",
    "delivery_status",
    "delivery_speed_tier",
    "total_items",
    "total_price",
    "total_freight",
    "total_order_value",
    "primary_category",
    "primary_payment_type",
    "total_payment_value",
    "freight_pct_of_order",
    "order_year",
    "order_month_num",
    "order_day_of_week",
)

# Minimum order counts for Repeat and Loyal buyers, and maximum days for Fast and Normal deliveries.
REPEAT_FROM, LOYAL_FROM = 2, 3
FAST_DAYS, NORMAL_DAYS = 7, 14

BUYER_KEY = "customer_unique_id"

_MOST_EXPENSIVE_ITEM = first_row_by("-price", "order_item_id", "product_id")
_LARGEST_PAYMENT = first_row_by("-payment_value", "payment_sequential", "payment_type")
_ITEM_SUMS = {
    "price": "CAST(sum(price) AS DECIMAL(14,2))",
    "freight": "CAST(sum(freight_value) AS DECIMAL(14,2))",
}
_PAYMENT_SUM = "CAST(sum(payment_value) AS DECIMAL(14,2))"
_BASKET_COLUMNS = (
    "coalesce(item_count, 0) AS total_items",
    "coalesce(price, 0) AS total_price",
    "coalesce(freight, 0) AS total_freight",
    "CAST(coalesce(price, 0) + coalesce(freight, 0) AS DECIMAL(14,2)) AS total_order_value",
    "category AS primary_category",
)


class ReportThresholds(NamedTuple):
    """Customer segment and delivery speed thresholds for the wide order table."""

    repeat_from: int = REPEAT_FROM
    loyal_from: int = LOYAL_FROM
    fast_days: int = FAST_DAYS
    normal_days: int = NORMAL_DAYS


def fct_orders(
    orders: DataFrame, customers: DataFrame, save: Save = unsaved
) -> DataFrame:
    """Build the shop order fact table by joining orders to customer details.

    Orders with an unknown customer are kept. An order whose customer is duplicated in staging is
    duplicated too, which the quality gate's uniqueness rule is meant to catch.
    """
    return with_customer_details(orders, prepare_customer_details(customers, save))


def prepare_customer_details(customers: DataFrame, save: Save = unsaved) -> SaltedTable:
    """Salt the customer side of the ``fct_orders`` join for reuse across batches of orders."""
    details = customers.selectExpr(
        "customer_id",
        "full_name AS customer_name",
        "email AS customer_email",
        "customer_since",
    )
    return SaltedTable.of(details, "customer_id", save)


def with_customer_details(orders: DataFrame, details: SaltedTable) -> DataFrame:
    """Join orders to the salted customer details to produce ``fct_orders`` rows."""
    return details.left_join(orders).selectExpr(
        "order_id",
        "order_date",
        "order_amount",
        "status",
        "is_completed",
        "customer_name",
        "customer_email",
        "customer_since",
    )


def build_weighted_fct_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a weighted ``fct_orders`` for counts and sums, avoiding the full join fan-out.

    Each order has at most two rows, for customer matches with and without a name.
    ``WEIGHT_COLUMN`` holds the number of rows each represents. ``customer_name`` is one of the
    matching names, and the other customer details are omitted.
    """
    match_counts = (
        customers.groupBy("customer_id", *aliased_columns(nameless="full_name IS NULL"))
        .agg(*aliased_columns(customer_name="min(full_name)", matches="count(*)"))
        .drop("nameless")
    )
    return (
        lookup_join(orders, match_counts, "customer_id")
        .selectExpr("*", f"coalesce(matches, 1) AS {WEIGHT_COLUMN}")
        .drop("customer_id", "matches")
    )


def dim_market_products(products: DataFrame) -> DataFrame:
    """Deduplicate products by ID, taking the category and measurements from a single staged row."""
    return deduplicate_by_key(
        products,
        "product_id",
        "category",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_market_sellers(sellers: DataFrame) -> DataFrame:
    """Deduplicate sellers by ID, taking the address from a single staged row."""
    deduplicated = deduplicate_by_key(
        sellers, "seller_id", "seller_state", "seller_city", "seller_zip_code_prefix"
    )
    return deduplicated.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def dim_market_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order, taking the primary type from the largest payment."""
    return payments.groupBy("order_id").agg(
        *aliased_columns(
            total_payment_value=_PAYMENT_SUM,
            payment_count="count(*)",
            max_installments="max(payment_installments)",
            primary_payment_type=f"{_LARGEST_PAYMENT}.payment_type",
        )
    )


def customer_accounts(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by ``customer_id``, keeping the buyer ID, state and city."""
    return deduplicate_by_key(
        customers,
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
    )


def customer_segment(
    order_count: str, repeat_from: int = REPEAT_FROM, loyal_from: int = LOYAL_FROM
) -> str:
    """Return a SQL expression mapping ``order_count`` to a segment, or to null for no orders."""
    return f"""CASE
        WHEN {order_count} >= {literal(loyal_from)} THEN 'Loyal'
        WHEN {order_count} >= {literal(repeat_from)} THEN 'Repeat'
        WHEN {order_count} >= 1 THEN 'One Time'
    END"""


def dim_market_customers(
    accounts: DataFrame,
    orders: DataFrame,
    repeat_from: int = REPEAT_FROM,
    loyal_from: int = LOYAL_FROM,
) -> DataFrame:
    """Return each buyer's distinct order count (any status), first/last order time and segment."""
    accounts = accounts.filter("customer_unique_id IS NOT NULL")
    buyer_orders = (
        lookup_join(orders, _prevent_broadcast(accounts), "customer_id", "inner")
        .groupBy("customer_unique_id", "order_id")
        .agg(*aliased_columns(first_at="min(ordered_at)", last_at="max(ordered_at)"))
    )
    # Add buyers without orders through a union. A left join from accounts would put the skewed
    # orders on the right side, which AQE cannot split.
    activity = union_all([buyer_orders, accounts.select("customer_unique_id")])
    buyers = activity.groupBy("customer_unique_id").agg(
        *aliased_columns(
            order_count="count(order_id)",
            first_order_at="min(first_at)",
            last_order_at="max(last_at)",
        )
    )
    segment = customer_segment("order_count", repeat_from, loyal_from)
    return buyers.selectExpr("*", f"{segment} AS customer_segment")


def fct_market_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, in_buckets: bool = False
) -> DataFrame:
    """Return each staged order with its item totals and the category of its most expensive item.

    ``products`` is the product dimension. The most expensive item is selected first, so the
    category is looked up once per order instead of once per item. With ``in_buckets``, the result
    is partitioned for a write bucketed by ``order_id``.
    """
    baskets = items.groupBy("order_id").agg(
        *aliased_columns(
            item_count="count(*)",
            **_ITEM_SUMS,
            product_id=f"{_MOST_EXPENSIVE_ITEM}.product_id",
        )
    )
    orders_with_totals = _with_baskets(orders, baskets, products, in_buckets)
    return orders_with_totals.selectExpr(*orders.columns, *_BASKET_COLUMNS)


def rpt_market_orders(
    fact: DataFrame,
    accounts: DataFrame,
    buyers: DataFrame,
    payments: DataFrame,
    fast_days: int = FAST_DAYS,
    normal_days: int = NORMAL_DAYS,
    in_buckets: bool = False,
) -> DataFrame:
    """Build the wide order table used by dashboards, reports and quality checks.

    It has one row per row of ``fact``. ``buyers`` and ``payments`` are dimension tables.
    Set ``in_buckets`` when ``fact`` and ``payments`` are bucketed by ``order_id``.
    """
    accounts = lookup_join(
        accounts,
        _prevent_broadcast(buyers.select(BUYER_KEY, "customer_segment")),
        BUYER_KEY,
    )
    # Join payments first: a bucketed or freshly computed fact is already partitioned for that join.
    if in_buckets:
        fact_with_payments = fact.join(_prevent_broadcast(payments), "order_id", "left")
        orders = with_order_progress(
            lookup_join(fact_with_payments, _prevent_broadcast(accounts), "customer_id")
        )
    else:
        orders = lookup_join(
            lookup_join(fact, _prevent_broadcast(payments), "order_id"),
            _prevent_broadcast(accounts),
            "customer_id",
        )
    return _select_report_columns(orders, fast_days, normal_days)


def build_report_from_staging(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    save: Save,
    thresholds: ReportThresholds = ReportThresholds(),
) -> DataFrame:
    """Build the wide order table without the fact table or any dimension except ``products``.

    Orders are joined to accounts once, and buyer segments are computed from the result. Items and
    payments are combined in a single aggregation by order.
    """
    orders_with_accounts = save(with_accounts(orders, customers))
    segmented = lookup_join(
        orders_with_accounts,
        compute_buyer_segments(orders_with_accounts, thresholds),
        BUYER_KEY,
    )
    return report_rows(segmented, items, payments, products, thresholds)


def with_accounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer ID and address to staged orders."""
    return lookup_join(orders, customer_accounts(customers), "customer_id")


def compute_buyer_segments(
    orders: DataFrame, thresholds: ReportThresholds
) -> DataFrame:
    """Compute each buyer's segment. ``orders`` must contain the buyer's full order history."""
    order_count = "count(DISTINCT order_id)"
    segment = customer_segment(
        order_count, thresholds.repeat_from, thresholds.loyal_from
    )
    return (
        orders.filter(f"{BUYER_KEY} IS NOT NULL")
        .groupBy(BUYER_KEY)
        .agg(*aliased_columns(customer_segment=segment))
    )


def report_rows(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    thresholds: ReportThresholds,
) -> DataFrame:
    """Build wide order table rows from orders that already have account and segment columns."""
    items_and_payments = union_all([items.selectExpr("*", "true AS is_item"), payments])
    largest_payment = f"{_LARGEST_PAYMENT} FILTER (WHERE is_item IS NULL)"
    baskets = items_and_payments.groupBy("order_id").agg(
        *aliased_columns(
            item_count="count(is_item)",
            **_ITEM_SUMS,
            product_id=f"({_MOST_EXPENSIVE_ITEM} FILTER (WHERE is_item)).product_id",
            total_payment_value=_PAYMENT_SUM,
            primary_payment_type=f"({largest_payment}).payment_type",
        )
    )
    orders_with_totals = _with_baskets(orders, baskets, products).selectExpr(
        "*", *_BASKET_COLUMNS
    )
    return _select_report_columns(
        orders_with_totals, thresholds.fast_days, thresholds.normal_days
    )


def _with_baskets(
    orders: DataFrame, baskets: DataFrame, products: DataFrame, in_buckets: bool = False
) -> DataFrame:
    baskets = lookup_join(
        baskets, products.select("product_id", "category"), "product_id"
    )
    if in_buckets:
        return with_order_progress(
            lookup_join_for_buckets(orders, _prevent_broadcast(baskets), "order_id")
        )
    return lookup_join(orders, _prevent_broadcast(baskets), "order_id")


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table about as large as orders is not broadcast via the driver.

    Spark estimates size from compressed files, so even a million rows can look small enough to
    broadcast.
    """
    return df.hint("merge")


def _select_report_columns(
    orders: DataFrame, fast_days: int, normal_days: int
) -> DataFrame:
    derived = {
        "delivery_status": """CASE
            WHEN delivered_at IS NULL THEN 'Not Delivered'
            WHEN days_early_or_late >= 0 THEN 'On Time'
            WHEN days_early_or_late < 0 THEN 'Late'
        END""",
        "delivery_speed_tier": f"""CASE
            WHEN days_to_deliver IS NULL THEN 'Not Delivered'
            WHEN days_to_deliver <= {literal(fast_days)} THEN 'Fast'
            WHEN days_to_deliver <= {literal(normal_days)} THEN 'Normal'
            ELSE 'Slow'
        END""",
        "freight_pct_of_order": (
            "CAST(try_divide(100 * total_freight, total_order_value) AS DECIMAL(14,2))"
        ),
        "order_year": "year(ordered_at)",
        "order_month_num": "month(ordered_at)",
        "order_day_of_week": "dayofweek(ordered_at) - 1",
    }
    return orders.selectExpr(
        *(f"{derived.get(name, name)} AS {name}" for name in REPORT_COLUMNS)
    )
