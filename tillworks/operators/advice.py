"""Plain-language answers to business questions, based on the metrics for a slice of orders.

Spark aggregates orders into metrics per group, then into one summary row per slice with its totals
and its top- and bottom-ranked groups. Each topic renders a finding and an action from that row
using fixed templates, so every number in an answer is a computed value.
"""

import re
from collections.abc import Mapping
from string import Formatter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from tillworks.functions.dates import month_label, weekday_name
from tillworks.functions.expressions import (
    case_when,
    literal,
    aliased_columns,
    translate,
)
from tillworks.functions.numbers import percent
from tillworks.operators.business import Slice, explode_by_slice
from tillworks.operators.frames import (
    aggregate_grouping_sets,
    create_literal_df,
    union_all,
)
from tillworks.operators.measures import BASE_AGGREGATES, KPIS

# Means over fewer orders are noisy, so a smaller group ranks first only if none meets this minimum.
MIN_RELIABLE_ORDERS = 30

# Grouping dimensions, each mapped to the SQL expression for its group label.
_GROUP_EXPRS = {
    "segment": "customer_segment",
    "buyers": translate(
        "customer_segment",
        {"One Time": "one-time", "Repeat": "returning", "Loyal": "returning"},
    ),
    "state": "customer_state",
    "category": "primary_category",
    "speed": "if(is_delivered, nullif(delivery_speed_tier, 'Not Delivered'), NULL)",
    "weekday": weekday_name("order_day_of_week"),
    "month": month_label("order_year", "order_month_num"),
}
_GROUP_METRICS_STRUCT = (
    "struct(item, orders, revenue, revenue_pct, freight_pct, " + ", ".join(KPIS) + ")"
)

# Groups referenced by the templates, as (dimension, expression to maximise).
_LEADERS = {
    "top_segment": ("segment", "revenue"),
    "top_state": ("state", "revenue"),
    "top_category": ("category", "revenue"),
    "top_month": ("month", "revenue"),
    "last_month": ("month", "item"),
    "busiest_day": ("weekday", "orders"),
    "returning": ("buyers", "if(item = 'returning', 1, NULL)"),
    "one_time": ("buyers", "if(item = 'one-time', 1, NULL)"),
}
_LEADERS_BY_MEAN = {
    "fastest_state": ("state", "-avg_delivery_days"),
    "slowest_state": ("state", "avg_delivery_days"),
    "cheapest_state": ("state", "if(revenue > 0, -freight_pct, NULL)"),
    "loyal_category": ("category", "retention_rate"),
    "fickle_category": ("category", "-retention_rate"),
    "dearest_category": ("category", "avg_order_value"),
    "dearest_speed": ("speed", "avg_order_value"),
    "cheapest_speed": ("speed", "-avg_order_value"),
}
# Opposite ends of a ranking. The comparison is skipped when both are the same group.
_COMPARISON_PAIRS = {
    "slowest_state": "fastest_state",
    "fickle_category": "loyal_category",
    "cheapest_speed": "dearest_speed",
}


class Advice(NamedTuple):
    """An insight drawn from the metrics and a recommended action."""

    insight: str
    action: str


class Topic(NamedTuple):
    """A question type with its regex, relevant dimensions, and finding and action templates.

    For findings that compare two groups, ``alone`` is the fallback for a slice with only one group.
    """

    name: str
    pattern: str
    groups: tuple[str, ...]
    finding: str
    action: str
    alone: Advice | None = None


_OPENING_TEMPLATE = (
    "The {total_orders} orders brought a delivered revenue of {total_revenue}."
)
_NO_ORDERS_ADVICE = Advice(
    "No orders match these filters. That leaves 0 orders to judge by.",
    "Remove or widen a filter and ask again.",
)

# Order matters: a question is routed to the first topic whose pattern matches.
TOPICS = (
    Topic(
        "the share of returning buyers",
        r"(share|%|percent).*(repeat|returning|one.time)",
        ("buyers",),
        "Returning buyers bring {returning.revenue_pct}% of all order value and one-time buyers"
        " {one_time.revenue_pct}%.",
        "Offer every first-time buyer a voucher for a second order.",
    ),
    Topic(
        "retention",
        r"retention|retain|churn|come back",
        ("buyers", "category"),
        "Returning buyers place {retention_rate}% of them, from {fickle_category.retention_rate}%"
        " in {fickle_category.item} to {loyal_category.retention_rate}% in {loyal_category.item}.",
        "Send buyers of {fickle_category.item} a follow-up offer within a month of delivery.",
        Advice(
            "Returning buyers place {retention_rate}% of them, and no category stands apart.",
            "Send these buyers a follow-up offer within a month of delivery.",
        ),
    ),
    Topic(
        "order value and delivery speed",
        r"value.*(speed|deliver)|(speed|deliver).*value",
        ("speed",),
        "{dearest_speed.item} deliveries are worth most, {dearest_speed.avg_order_value:.2f} on"
        " average, and {cheapest_speed.item} ones least, {cheapest_speed.avg_order_value:.2f}.",
        "Give orders above {avg_order_value:.2f} priority handling.",
    ),
    Topic(
        "delivery times",
        r"deliver|shipping",
        ("state", "speed"),
        "Delivery takes {avg_delivery_days} days on average and varies with the destination, from"
        " {fastest_state.avg_delivery_days} days in {fastest_state.item} to"
        " {slowest_state.avg_delivery_days} in {slowest_state.item}.",
        "Recruit sellers or add a carrier close to {slowest_state.item}.",
        Advice(
            "Delivery takes {avg_delivery_days} days on average, and no state stands apart.",
            "Compare seller handling and transit times on the routes to {fastest_state.item}.",
        ),
    ),
    Topic(
        "risks to growth",
        r"risk|threat|growth|slowing|declin",
        ("state", "month"),
        "Revenue leans on {top_state.item}, which brings {top_state.revenue_pct}% of all order"
        " value. The latest month, {last_month.item}, brought {last_month.revenue} against"
        " {top_month.revenue} in the best, {top_month.item}.",
        "Protect service levels in {top_state.item} while winning buyers elsewhere.",
    ),
    Topic(
        "the best state",
        r"\bstates?\b|region|\broi\b",
        ("state",),
        "{top_state.item} brings the most order value, {top_state.revenue}, and freight takes the"
        " least of it in {cheapest_state.item}, {cheapest_state.freight_pct}%.",
        "Put the next marketing budget into {top_state.item}.",
    ),
    Topic(
        "the best category",
        r"categor|product|invest",
        ("category",),
        "The largest category is {top_category.item}, with an order value of"
        " {top_category.revenue}, or {top_category.revenue_pct}% of the whole.",
        "Widen the range and deepen the stock in {top_category.item}.",
    ),
    Topic(
        "revenue opportunities",
        r"opportunit|upside",
        ("category", "buyers"),
        "A delivered order is worth {avg_order_value:.2f} on average, and most in"
        " {dearest_category.item}, at {dearest_category.avg_order_value:.2f}.",
        "Promote {dearest_category.item} to existing buyers.",
    ),
    Topic(
        "customer segments",
        r"segment",
        ("segment",),
        "The {top_segment.item} segment brings the most order value, {top_segment.revenue}, or"
        " {top_segment.revenue_pct}% of the whole.",
        "Design the next campaign for the {top_segment.item} segment.",
    ),
    Topic(
        "the busiest day",
        r"weekday|day of (the )?week|which day",
        ("weekday",),
        "{busiest_day.item} is the busiest day, with {busiest_day.orders} orders.",
        "Schedule promotions and extra staff for {busiest_day.item}.",
    ),
    Topic(
        "the business as a whole",
        r"",
        tuple(_GROUP_EXPRS),
        "No standing analysis fits the question, so this is an overview: a delivered order is worth"
        " {avg_order_value:.2f} on average, and returning buyers place {retention_rate}%.",
        "Start with {top_category.item}, the largest category, and ask about its buyers.",
    ),
)


def compute_group_metrics(report: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Compute each slice's totals and its metrics per ``breakdown`` and ``item`` in one scan."""
    label_exprs = {f"by_{name}": expr for name, expr in _GROUP_EXPRS.items()}
    aggregated = aggregate_grouping_sets(
        explode_by_slice(report, slices).select("*", *aliased_columns(**label_exprs)),
        {"total": [], **{name: [f"by_{name}"] for name in _GROUP_EXPRS}},
        {**BASE_AGGREGATES, "freight": "sum(total_freight)"},
        within=["slice_name"],
    )
    total_revenue_expr = (
        "sum(revenue) OVER (PARTITION BY slice_name, breakdown) AS whole"
    )
    return aggregated.selectExpr("*", total_revenue_expr).select(
        "slice_name",
        "breakdown",
        *aliased_columns(
            item=case_when("breakdown", {name: f"by_{name}" for name in _GROUP_EXPRS}),
            orders="orders",
            revenue="revenue",
            revenue_pct=percent("revenue", "whole"),
            freight_pct=percent("freight", "revenue"),
            **KPIS,
        ),
    )


def summarise_slices(group_metrics: DataFrame, slice_names: list[str]) -> DataFrame:
    """Return one row per slice with its KPIs and a struct per top-ranked group (null if none)."""
    agg_exprs = {
        name: f"max({name}) FILTER (WHERE breakdown = 'total')" for name in KPIS
    }
    for name, (dimension, metric) in (_LEADERS | _LEADERS_BY_MEAN).items():
        has_enough_orders = (
            f"orders >= {MIN_RELIABLE_ORDERS if name in _LEADERS_BY_MEAN else 0}"
        )
        is_candidate = f"breakdown = {literal(dimension)} AND item IS NOT NULL AND {metric} IS NOT NULL"
        sort_key = f"struct({has_enough_orders}, {metric}, orders, item)"
        agg_exprs[name] = (
            f"max_by({_GROUP_METRICS_STRUCT}, {sort_key}) FILTER (WHERE {is_candidate})"
        )
    default_totals = create_literal_df(
        group_metrics.sparkSession,
        [
            {"slice_name": name, "breakdown": "total", "total_orders": 0}
            for name in slice_names
        ],
        "slice_name string, breakdown string, total_orders bigint",
    )
    return (
        union_all([group_metrics, default_totals])
        .groupBy("slice_name")
        .agg(*aliased_columns(**agg_exprs))
    )


def topic_of(question: str) -> Topic:
    """Return the first topic that matches the question, falling back to the overview."""
    return next(topic for topic in TOPICS if re.search(topic.pattern, question.lower()))


def render_advice(topic: Topic, summary: Row) -> Advice:
    """Render a topic for one ``summarise_slices`` row, using a fallback if values are missing."""
    if not summary.total_orders:
        return _NO_ORDERS_ADVICE
    values = summary.asDict()
    values |= {
        low: None
        for low, high in _COMPARISON_PAIRS.items()
        if values[low] == values[high]
    }
    insufficient_data = Advice(
        f"They hold too little to judge {topic.name}.",
        f"Widen the filters or complete the data before deciding on {topic.name}.",
    )
    templates = (Advice(topic.finding, topic.action), topic.alone, insufficient_data)
    finding, action = next(
        template for template in templates if template and _can_render(template, values)
    )
    return Advice(
        f"{_OPENING_TEMPLATE} {finding}".format(**values), action.format(**values)
    )


def _can_render(template: Advice, values: Mapping[str, Any]) -> bool:
    """Return whether every placeholder in the template has a non-null value."""
    fields = (
        field.partition(".")
        for _, field, *_ in Formatter().parse("".join(template))
        if field
    )
    return all(
        values[name] is not None
        and (not subfield or values[name][subfield] is not None)
        for name, _, subfield in fields
    )
