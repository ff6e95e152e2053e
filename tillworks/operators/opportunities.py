"""Monthly revenue drivers, delivery times by route, and market basket analysis."""

from pyspark.sql import DataFrame

from tillworks.functions.dates import exact_seconds_between
from tillworks.functions.expressions import (
    explode_records,
    case_when,
    literal,
    aliased_columns,
)
from tillworks.functions.numbers import to_money
from tillworks.operators.frames import Save, aggregate_grouping_sets
from tillworks.operators.joins import lookup_join
from tillworks.operators.trends import with_order_month

DRIVER_DIMENSIONS = ("customer_segment", "customer_state", "primary_category")
MIN_BASKETS = 2

# Start and end timestamp columns for each delivery stage.
_STAGES = {
    "approval_hours": ("ordered_at", "approved_at"),
    "handling_hours": ("approved_at", "shipped_at"),
    "transit_hours": ("shipped_at", "delivered_at"),
}


def compute_revenue_change_drivers(report: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change by segment, state and category.

    ``volume_effect`` is the change in order count times the previous month's average order value,
    and ``value_effect`` is the remainder. Within a dimension, the effects sum to the month's total
    change, and ``place`` ranks the items by absolute change.
    """
    monthly_totals = aggregate_grouping_sets(
        with_order_month(report.filter("ordered_at IS NOT NULL")),
        {name: [name] for name in DRIVER_DIMENSIONS},
        {"rows": "count(*)", "amount": "sum(total_order_value)"},
        within=["order_month"],
    )
    # Emit each month's totals twice: for that month, and as the next month's prior period.
    periods = explode_records(
        {"order_month": f"add_months(order_month, {offset})", "own": f"{offset} = 0"}
        for offset in (0, 1)
    )
    item = case_when("breakdown", {name: name for name in DRIVER_DIMENSIONS})
    volume_thousandths = (
        "(orders - prior_orders) * prior_revenue * 1000 DIV prior_orders"
    )
    volume_effect = to_money(
        f"if(prior_orders = 0, change, {to_money(f'round({volume_thousandths}, -1) * 0.001BD')})"
    )
    order_by = "abs(change) DESC, item NULLS LAST"
    return (
        monthly_totals.selectExpr(
            "breakdown AS dimension", f"{item} AS item", "rows", "amount", periods
        )
        .groupBy("order_month", "dimension", "item")
        .agg(
            *aliased_columns(
                orders="sum(if(own, rows, 0))",
                prior_orders="sum(if(own, 0, rows))",
                revenue=to_money("sum(if(own, amount, 0))"),
                prior_revenue=to_money("sum(if(own, 0, amount))"),
            )
        )
        .selectExpr("*", "revenue - prior_revenue AS change")
        .selectExpr(
            "order_month",
            "dimension",
            "item",
            f"row_number() OVER (PARTITION BY order_month, dimension ORDER BY {order_by}) AS place",
            "orders",
            "prior_orders",
            "revenue",
            "prior_revenue",
            f"{volume_effect} AS volume_effect",
            f"{to_money(f'change - {volume_effect}')} AS value_effect",
            "sum(orders) OVER (PARTITION BY order_month, dimension) AS month_orders",
        )
        .filter("month_orders > 0")
        .drop("month_orders")
    )


def compute_delivery_stage_times(
    report: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute late shipment counts and average hours per stage, by seller and customer state.

    A shipment is one seller's part of a delivered order, due at the carrier by that seller's
    earliest deadline. Averages include only shipments whose four timestamps are non-null and in
    chronological order.
    """
    deadlines = (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(*aliased_columns(deadline="min(shipping_limit_date)"))
    )
    shipments = lookup_join(
        deadlines, sellers.select("seller_id", "seller_state"), "seller_id"
    )
    has_valid_times = " AND ".join(
        f"{start} <= {end}" for start, end in _STAGES.values()
    )

    def mean_hours_expr(start: str, end: str) -> str:
        seconds = (
            f"sum({exact_seconds_between(start, end)}) FILTER (WHERE {has_valid_times})"
        )
        return f"double({seconds}) / count_if({has_valid_times}) / 3600"

    stage_hours = {name: mean_hours_expr(*bounds) for name, bounds in _STAGES.items()}
    return (
        lookup_join(report.filter("is_delivered"), shipments, "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            *aliased_columns(
                shipments="count(*)",
                late_handovers="count_if(shipped_at > deadline)",
                late_deliveries="count_if(days_early_or_late < 0)",
                timed_shipments=f"count_if({has_valid_times})",
                **stage_hours,
            )
        )
    )


def find_cross_sell_pairs(
    orders: DataFrame, items: DataFrame, save: Save, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their ``lift``.

    A basket is the set of distinct products in a known order. If two products share several
    baskets, at least one of those is not the largest basket of either product. Each product's
    largest basket is therefore excluded from the self-join and looked up afterwards, so that a
    single very large order generates no candidate pairs.
    """
    order_ids = orders.select("order_id").distinct()
    valid_items = lookup_join(
        items.filter("product_id IS NOT NULL"), order_ids, "order_id", "semi"
    )
    basket_items = save(valid_items.select("order_id", "product_id").distinct())
    baskets = basket_items.groupBy("order_id").agg(*aliased_columns(size="count(*)"))
    largest_basket = (
        "max(struct(size, order_id)).order_id" if min_baskets > 1 else "string(NULL)"
    )
    frequent_products = (
        lookup_join(basket_items, baskets, "order_id", "inner")
        .groupBy("product_id")
        .agg(*aliased_columns(orders="count(*)", largest=largest_basket))
        .filter(f"orders >= {literal(min_baskets)}")
    )
    candidate_items = save(
        lookup_join(basket_items, frequent_products, "product_id", "inner").filter(
            "NOT order_id <=> largest"
        )
    )
    a, b = (
        candidate_items.select("order_id", "product_id", "orders", "largest").toDF(
            "order_id", f"product_{side}", f"orders_{side}", f"largest_{side}"
        )
        for side in "ab"
    )
    pairs = (
        a.join(b, "order_id")
        .filter("product_a < product_b")
        .groupBy(*a.columns[1:], *b.columns[1:])
        .agg(*aliased_columns(shared="count(*)"))
    )
    for side, other_side in ("ab", "ba"):
        keys = [f"largest_{side}", f"product_{other_side}"]
        pairs = lookup_join(
            pairs, basket_items.toDF(*keys).selectExpr("*", f"1 AS in_{side}"), keys
        )
    support_count = (
        "shared + zeroifnull(in_a) + if(largest_a = largest_b, 0, zeroifnull(in_b))"
    )
    return (
        pairs.selectExpr(
            "product_a",
            "product_b",
            f"{support_count} AS orders_together",
            "orders_a",
            "orders_b",
        )
        .filter(f"orders_together >= {literal(min_baskets)}")
        .selectExpr(
            "*",
            f"orders_together * {baskets.count()}D / (double(orders_a) * orders_b) AS lift",
        )
    )
