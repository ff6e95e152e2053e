"""Marketplace dashboard queries: individual panels and a combined overview for any slice.

Window functions for shares and ranks run over aggregated rows, never over order-level data.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label
from tillworks.functions.expressions import case_when, aliased_columns, translate
from tillworks.functions.numbers import bar_percent
from tillworks.functions.text import category_label, payment_label
from tillworks.operators.frames import (
    aggregate_grouping_sets,
    create_literal_df,
    rank_top_n,
    union_all,
)
from tillworks.operators.measures import (
    AVG_DELIVERY_DAYS,
    AVG_ORDER_VALUE,
    BASE_AGGREGATES,
    KPIS,
    aggregate_by,
    aggregate_by_non_null,
)

TOP_STATES = 10
TOP_CATEGORIES = 12

_MONTH_LABEL = month_label("order_year", "order_month_num")


@dataclass(frozen=True)
class Slice:
    """The dashboard's four equality filters. ``None`` disables a filter."""

    order_year: int | None = None
    customer_segment: str | None = None
    customer_state: str | None = None
    primary_category: str | None = None

    def matches(self) -> Column:
        """Return the filter predicate. Values are bound as literals, never interpolated into SQL."""
        conditions = [
            F.col(name) == value
            for name, value in asdict(self).items()
            if value is not None
        ]
        return reduce(and_, conditions) if conditions else F.lit(True)


FILTER_COLUMNS = tuple(column.name for column in fields(Slice))


def filter_by_slice(report: DataFrame, chosen: Slice) -> DataFrame:
    """Filter the report to a slice. A year filter enables partition pruning on the stored table."""
    return report.filter(chosen.matches())


def compute_business_kpis(report: DataFrame) -> DataFrame:
    """Return one row with orders, delivered revenue, averages, delivery rate and retention rate."""
    return aggregate_by(report).select(*aliased_columns(**KPIS))


def compute_revenue_trend(report: DataFrame) -> DataFrame:
    """Return monthly orders and revenue in chronological order, omitting months without orders."""
    month_columns = ("order_year", "order_month_num")
    return (
        aggregate_by_non_null(report, *month_columns)
        .selectExpr(
            *month_columns, f"{_MONTH_LABEL} AS month_label", "orders", "revenue"
        )
        .orderBy(*month_columns)
    )


def compute_segment_breakdown(report: DataFrame) -> DataFrame:
    """Return orders and revenue per non-null segment, with orders as a percent of the largest."""
    pct_of_max = f"int({bar_percent('orders', 'max(orders) OVER ()')}) AS pct_of_max"
    return (
        aggregate_by_non_null(report, "customer_segment")
        .selectExpr("customer_segment", "orders", "revenue", pct_of_max)
        .orderBy(F.desc("orders"), "customer_segment")
    )


def rank_states_by_revenue(report: DataFrame, limit: int = TOP_STATES) -> DataFrame:
    """Return the top states by revenue, with delivery time and percent of the highest revenue."""
    states = aggregate_by_non_null(report, "customer_state")
    return rank_top_n(
        states, limit, F.desc("revenue"), F.asc("customer_state")
    ).selectExpr(
        "customer_state",
        "place",
        "orders",
        "revenue",
        f"{AVG_DELIVERY_DAYS} AS avg_delivery_days",
        f"{bar_percent('revenue', 'max(revenue) OVER ()')} AS pct_of_top",
    )


def count_orders_by_delivery_tier(report: DataFrame) -> DataFrame:
    """Count orders of all statuses per delivery speed tier, largest first."""
    return (
        aggregate_by_non_null(report, "delivery_speed_tier")
        .select("delivery_speed_tier", "orders")
        .orderBy(F.desc("orders"), "delivery_speed_tier")
    )


def compute_payment_share(report: DataFrame) -> DataFrame:
    """Return orders, revenue and order share per primary payment type, ignoring null types."""
    return (
        aggregate_by_non_null(report, "primary_payment_type")
        .selectExpr(
            "primary_payment_type",
            f"{payment_label('primary_payment_type')} AS display_name",
            "orders",
            "revenue",
            f"int({bar_percent('orders', 'sum(orders) OVER ()')}) AS share_pct",
        )
        .orderBy(F.desc("orders"), "primary_payment_type")
    )


def rank_categories_by_revenue(
    report: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by revenue, with average order value across all statuses."""
    categories = aggregate_by_non_null(report, "primary_category")
    return rank_top_n(
        categories, limit, F.desc("revenue"), F.asc("primary_category")
    ).selectExpr(
        "primary_category",
        "place",
        f"{category_label('primary_category')} AS display_name",
        "orders",
        "revenue",
        f"{AVG_ORDER_VALUE} AS avg_order_value",
    )


def count_orders_by_weekday(report: DataFrame) -> DataFrame:
    """Count orders per day of the week, from Sunday (0) to Saturday (6)."""
    weekdays = aggregate_by_non_null(report, "order_day_of_week")
    return weekdays.select("order_day_of_week", "orders").orderBy("order_day_of_week")


def filter_cube(report: DataFrame) -> DataFrame:
    """Compute KPIs for every non-empty slice; a null filter column means the filter is disabled.

    Orders are pre-aggregated to the finest grain, so the cube's 16x expansion applies to the small
    aggregate rather than the full table.
    """
    is_selectable = " AND ".join(
        f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in FILTER_COLUMNS
    )
    return (
        aggregate_by(report, *FILTER_COLUMNS)
        .cube(*FILTER_COLUMNS)
        .agg(
            *aliased_columns(
                selectable=is_selectable,
                **{name: f"sum({name})" for name in BASE_AGGREGATES},
            )
        )
        .filter("selectable")
        .select(*FILTER_COLUMNS, *aliased_columns(**KPIS))
    )


@dataclass(frozen=True)
class _Panel:
    """An overview panel's grouping keys, label, ascending sort key, measures and row limit."""

    keys: tuple[str, ...]
    item: str
    sort_key: str = "-orders"
    measures: Mapping[str, str] = field(default_factory=dict)
    limit: int | None = None


_REVENUE_MEASURES = {"revenue": "revenue"}
_KPI_MEASURES = {"revenue": KPIS["total_revenue"]} | {
    name: KPIS[name]
    for name in (
        "avg_order_value",
        "avg_delivery_days",
        "delivery_rate",
        "retention_rate",
    )
}
_PANELS = {
    "kpis": _Panel((), "'all'", measures=_KPI_MEASURES, limit=1),
    "revenue_trend": _Panel(
        ("order_year", "order_month_num"),
        _MONTH_LABEL,
        sort_key="order_year * 12 + order_month_num",
        measures=_REVENUE_MEASURES,
    ),
    "segments": _Panel(
        ("customer_segment",), "customer_segment", measures=_REVENUE_MEASURES
    ),
    "states": _Panel(
        ("customer_state",),
        "customer_state",
        sort_key="-revenue",
        measures=_REVENUE_MEASURES | {"avg_delivery_days": AVG_DELIVERY_DAYS},
        limit=TOP_STATES,
    ),
    "delivery": _Panel(("delivery_speed_tier",), "delivery_speed_tier"),
    "payments": _Panel(
        ("primary_payment_type",), "primary_payment_type", measures=_REVENUE_MEASURES
    ),
    "categories": _Panel(
        ("primary_category",),
        "primary_category",
        sort_key="-revenue",
        measures=_REVENUE_MEASURES | {"avg_order_value": AVG_ORDER_VALUE},
        limit=TOP_CATEGORIES,
    ),
    "day_of_week": _Panel(
        ("order_day_of_week",),
        "string(order_day_of_week)",
        sort_key="order_day_of_week",
    ),
}


def business_overview(report: DataFrame, chosen: Slice = Slice()) -> DataFrame:
    """Build all eight panels for one slice in long format, using a single scan."""
    return build_slice_overviews(report, {"chosen": chosen}).drop("slice_name")


def build_slice_overviews(report: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Build the overview for every named slice in a single scan.

    ``place`` is the display order within a panel. Measures that a panel does not use are null,
    and an empty slice has only its ``kpis`` row.
    """
    panel_keys = {name: panel.keys for name, panel in _PANELS.items()}
    aggregates = aggregate_grouping_sets(
        explode_by_slice(report, slices),
        panel_keys,
        BASE_AGGREGATES,
        within=["slice_name"],
    )
    # Add a zero-order KPI row per slice. If a real row exists, it ranks first and the limit drops this one.
    placeholders = create_literal_df(
        report.sparkSession,
        [{"slice_name": name, "breakdown": "kpis", "orders": 0} for name in slices],
        "slice_name string, breakdown string, orders bigint",
    )
    item_expr = case_when(
        "breakdown", {name: panel.item for name, panel in _PANELS.items()}
    )
    sort_expr = case_when(
        "breakdown", {name: panel.sort_key for name, panel in _PANELS.items()}
    )
    limit_expr = translate(
        "breakdown", {name: panel.limit for name, panel in _PANELS.items()}
    )
    # Rank null groups last and filter them afterwards. Spark would push an earlier filter below
    # the aggregation and evaluate the label eight times per order.
    order_by = f"item IS NULL, {sort_expr}, item"
    rank_expr = (
        f"row_number() OVER (PARTITION BY slice_name, breakdown ORDER BY {order_by})"
    )
    measure_exprs = {
        measure: case_when(
            "breakdown",
            {name: p.measures.get(measure, "NULL") for name, p in _PANELS.items()},
        )
        for measure in _KPI_MEASURES
    }
    return (
        union_all([aggregates, placeholders])
        .selectExpr("*", f"{item_expr} AS item")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"item IS NOT NULL AND place <= coalesce({limit_expr}, place)")
        .withColumns(dict(zip(measure_exprs, aliased_columns(**measure_exprs))))
        .selectExpr(
            "slice_name",
            "breakdown AS panel",
            "item",
            "place",
            "orders",
            *measure_exprs,
        )
    )


def explode_by_slice(report: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Emit each row once per matching slice. The initial filter enables predicate pushdown."""
    conditions = {name: slice_filter.matches() for name, slice_filter in slices.items()}
    slice_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        report.filter(reduce(or_, conditions.values()))
        .withColumn("slice_name", F.explode(slice_names))
        .filter("slice_name IS NOT NULL")
    )
