"""Predefined business insights computed from the wide order table.

Unlike the dashboard panels, these keep null grouping keys so that missing data stays visible.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import case_when, aliased_columns, translate
from tillworks.functions.numbers import mean, percent
from tillworks.operators.frames import aggregate_grouping_sets, rank_top_n
from tillworks.operators.measures import (
    AVG_DELIVERED_VALUE,
    AVG_DELIVERY_DAYS,
    BASE_AGGREGATES,
    aggregate_by,
)

TOP_STATES = 10


@dataclass(frozen=True)
class Insight:
    """An aggregate query definition: grouping key, measures, ascending sort, filter and limit."""

    key: str
    measures: Mapping[str, str]
    sort_key: str | None = None
    delivered_only: bool = False
    limit: int | None = None


INSIGHTS = {
    "segment_revenue": Insight("customer_segment", {"revenue": "revenue"}, "-revenue"),
    "fastest_states": Insight(
        "customer_state",
        {"avg_days": AVG_DELIVERY_DAYS},
        "avg_days",
        delivered_only=True,
        limit=TOP_STATES,
    ),
    "value_by_delivery_speed": Insight(
        "delivery_speed_tier", {"avg_value": AVG_DELIVERED_VALUE}, delivered_only=True
    ),
    "busiest_weekdays": Insight("order_day_of_week", {}, "-orders"),
    "payment_revenue": Insight(
        "primary_payment_type", {"revenue": "revenue"}, "-revenue"
    ),
}


def compute_insight(report: DataFrame, insight: Insight) -> DataFrame:
    """Return one insight's key, ``orders`` and measures, sorted and limited as configured."""
    filtered = report.filter("is_delivered") if insight.delivered_only else report
    key = insight.key
    aggregated = aggregate_by(filtered, key).select(
        key, "orders", *aliased_columns(**insight.measures)
    )
    if insight.sort_key is None:
        return aggregated
    ranked = aggregated.orderBy(
        F.expr(insight.sort_key).asc_nulls_last(), F.asc_nulls_last(key)
    )
    return ranked if insight.limit is None else ranked.limit(insight.limit)


def answer_all(
    report: DataFrame, insights: Mapping[str, Insight] = INSIGHTS
) -> DataFrame:
    """Compute insights with distinct grouping keys in a single scan, as one long-format table.

    ``item`` is the grouping value cast to string. ``place`` is its rank, or null for an insight
    without a sort key.
    """

    def case_by_insight(expressions: Mapping[str, str | None]) -> str:
        return case_when(
            "insight", {name: expr or "NULL" for name, expr in expressions.items()}
        )

    specs = insights.items()
    measures = dict.fromkeys(
        measure for _, insight in specs for measure in insight.measures
    )
    aggregated = aggregate_grouping_sets(
        report, {name: [insight.key] for name, insight in specs}, BASE_AGGREGATES
    )
    projected = aggregated.withColumnRenamed("breakdown", "insight").select(
        "insight",
        *aliased_columns(
            item=case_by_insight({name: f"string({i.key})" for name, i in specs}),
            orders=case_by_insight(
                {
                    name: "delivered_orders" if i.delivered_only else "orders"
                    for name, i in specs
                }
            ),
            **{
                m: case_by_insight({name: i.measures.get(m) for name, i in specs})
                for m in measures
            },
        ),
    )
    # Use one sort column per insight, because a shared one would coerce decimal amounts to double.
    order_by = ", ".join(
        f"{case_by_insight({name: i.sort_key})} NULLS LAST" for name, i in specs
    )
    position = (
        f"row_number() OVER (PARTITION BY insight ORDER BY {order_by}, item NULLS LAST)"
    )
    limit = translate("insight", {name: i.limit for name, i in specs})
    rank = case_by_insight({name: i.sort_key and "position" for name, i in specs})
    return (
        projected.filter("orders > 0")
        .selectExpr("*", f"{position} AS position")
        .filter(f"position <= coalesce({limit}, position)")
        .selectExpr("insight", "item", f"int({rank}) AS place", "orders", *measures)
    )


def slowest_states(report: DataFrame, limit: int = TOP_STATES) -> DataFrame:
    """Return the states with the highest average delivery time, along with their maximum."""
    state_stats = (
        report.filter("is_delivered")
        .groupBy("customer_state")
        .agg(
            *aliased_columns(
                orders="count(order_id)",
                avg_days=mean("days_to_deliver", 1),
                max_days="max(days_to_deliver)",
            )
        )
    )
    return rank_top_n(
        state_stats, limit, F.desc("avg_days"), F.asc_nulls_last("customer_state")
    )


def repeat_revenue_share(report: DataFrame) -> DataFrame:
    """Compute the revenue share of returning buyers (first orders included) and one-time buyers."""
    labeled = report.filter("customer_segment IS NOT NULL").selectExpr(
        "*", "if(customer_segment = 'One Time', 'one_time', 'returning') AS buyer_group"
    )
    return (
        aggregate_by(labeled, "buyer_group")
        .selectExpr("*", "sum(revenue) OVER () AS total")
        .selectExpr(
            "buyer_group",
            "orders",
            "revenue",
            f"{percent('revenue', 'total')} AS revenue_pct",
        )
    )
