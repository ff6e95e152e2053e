"""Daily report statistics, the report record and a text summary for the business owner."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.domain import PAYMENT_NAMES
from tillworks.functions.expressions import literal, aliased_columns, record
from tillworks.operators.frames import aggregate_grouping_sets, combine_summaries
from tillworks.operators.measures import (
    AVG_DELIVERED_VALUE,
    AVG_DELIVERY_DAYS,
    BASE_AGGREGATES,
)
from tillworks.operators.rules import summarise_quality
from tillworks.operators.suites import defect_count_exprs

# Maps each section to its grouping column and count metric. Nulls form their own group.
SECTIONS = {
    "status": ("order_status", "all_rows"),
    "delivery": ("delivery_speed_tier", "delivered_orders"),
    "segment": ("customer_segment", "all_rows"),
    "payment": ("primary_payment_type", "all_rows"),
}

_COUNTERS = {
    "all_rows": "count(*)",
    "latest_order_at": "max(ordered_at)",
    **BASE_AGGREGATES,
    **defect_count_exprs("null_order_ids", "null_customers"),
}
_TOTALS = {
    "total_orders": "all_rows",
    "total_revenue": "delivered_revenue",
    "avg_order_value": AVG_DELIVERED_VALUE,
    "avg_days_to_deliver": AVG_DELIVERY_DAYS,
    "null_order_ids": "null_order_ids",
    "null_customers": "null_customers",
}
_METRIC_COLUMNS = (
    *_TOTALS,
    "quality_checks_passed",
    "quality_checks_total",
    "data_issues",
)

# The summary flags slow deliveries and one-time buyers at or above these shares.
SLOW_SHARE_THRESHOLD = 0.15
ONE_TIME_SHARE_THRESHOLD = 0.5


def report_totals(report: DataFrame) -> DataFrame:
    """Return one row: orders, delivered revenue, averages (0 if undefined), null keys and freshness."""
    totals = {name: f"coalesce({expr}, 0)" for name, expr in _TOTALS.items()}
    return report.agg(*aliased_columns(**_COUNTERS)).select(
        *aliased_columns(**totals), "latest_order_at"
    )


def compute_section_counts(report: DataFrame, section: str) -> DataFrame:
    """Count orders per group for one of the ``SECTIONS``, largest group first."""
    column, count_metric = SECTIONS[section]
    return (
        report.groupBy(column)
        .agg(*aliased_columns(orders=_COUNTERS[count_metric]))
        .filter("orders > 0")
        .orderBy(F.desc("orders"), F.asc_nulls_last(column))
    )


def build_report_record(
    report: DataFrame, check_results: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one record with the totals, counts from ``check_results`` and the four breakdowns.

    Each breakdown is an array of ``(item, count)`` structs, largest first. The report table is
    scanned once, and only aggregated rows are collected into the arrays.
    """
    section_keys = {section: [column] for section, (column, _) in SECTIONS.items()}
    aggregates = aggregate_grouping_sets(
        report, {"totals": [], **section_keys}, _COUNTERS
    )
    fields = {
        name: f"coalesce(max({expr}) FILTER (WHERE breakdown = 'totals'), 0)"
        for name, expr in _TOTALS.items()
    }
    for section, (column, count_metric) in SECTIONS.items():
        entries = (
            f"collect_list({record({'rank': f'-{count_metric}', 'item': column})}) "
            f"FILTER (WHERE breakdown = {literal(section)} AND {count_metric} > 0)"
        )
        entry = record({"item": "e.item", "count": "-e.rank"})
        fields[section] = f"transform(sort_array({entries}), e -> {entry})"
    statistics = aggregates.agg(
        *aliased_columns(**fields, latest_order_at="max(latest_order_at)")
    )
    quality_summary = summarise_quality(check_results).selectExpr(
        "rules_passed AS quality_checks_passed", "rules_total AS quality_checks_total"
    )
    return combine_summaries(statistics, quality_summary).selectExpr(
        f"{literal(run_time)} AS run_time", "*", "null_order_ids > 0 AS data_issues"
    )


def unpivot_report_metrics(records: DataFrame) -> DataFrame:
    """Unpivot a report record into ``section, item, figure, latest_order_at`` rows."""

    def build_metric_struct(section: str, item: str, value: str) -> str:
        return record(
            {"section": literal(section), "item": item, "figure": f"double({value})"}
        )

    totals = f"array({', '.join(build_metric_struct('totals', literal(name), name) for name in _METRIC_COLUMNS)})"
    sections = [
        f"transform({s}, e -> {build_metric_struct(s, 'e.item', 'e.count')})"
        for s in SECTIONS
    ]
    metrics = f"concat({totals}, {', '.join(sections)})"
    return records.selectExpr(f"inline({metrics})", "latest_order_at")


def plain_language(stats: Mapping[str, Any]) -> dict[str, str]:
    """Format a report record as short paragraphs for a business owner, keyed by heading."""
    slow_share = _compute_share(stats["delivery"], "Slow")
    one_time_share = _compute_share(stats["segment"], "One Time")
    failed_count = stats["quality_checks_total"] - stats["quality_checks_passed"]
    # (condition, concern, recommendation) tuples, highest priority first.
    checks = [
        (
            stats["total_orders"] == 0,
            "There are no orders at all.",
            "Check that the order files arrived and loaded.",
        ),
        (
            failed_count > 0,
            f"The data failed {failed_count} of its quality checks, so the figures may be off.",
            "Have the rows behind the failed checks corrected before acting on these figures.",
        ),
        (
            stats["null_customers"] > 0,
            f"Orders without a customer: {stats['null_customers']:,}.",
            "Find out why the checkout lets orders through without a customer.",
        ),
        (
            slow_share >= SLOW_SHARE_THRESHOLD,
            f"{slow_share:.0%} of deliveries were slow.",
            "Talk to the sellers and carriers that serve the slowest states.",
        ),
        (
            one_time_share >= ONE_TIME_SHARE_THRESHOLD,
            f"{one_time_share:.0%} of orders come from buyers who have not returned.",
            "Send first-time buyers an offer soon after their delivery.",
        ),
    ]
    concerns = [(concern, advice) for applies, concern, advice in checks if applies]
    top_payment = next(
        (entry["item"] for entry in stats["payment"] if entry["item"]), None
    )
    return {
        "Sales": (
            f"As of {stats['run_time']:%d %B %Y} there are {stats['total_orders']:,} orders. "
            f"Delivered orders brought in ${stats['total_revenue']:,.2f}, "
            f"or ${stats['avg_order_value']:,.2f} each."
        ),
        "Delivery": (
            f"Delivery takes {stats['avg_days_to_deliver']} days on average: "
            f"{_compute_share(stats['delivery'], 'Fast'):.0%} fast, "
            f"{_compute_share(stats['delivery'], 'Normal'):.0%} normal and {slow_share:.0%} slow."
        ),
        "Customers": (
            f"One-time buyers placed {one_time_share:.0%} of the orders, "
            f"repeat buyers {_compute_share(stats['segment'], 'Repeat'):.0%} "
            f"and loyal buyers {_compute_share(stats['segment'], 'Loyal'):.0%}."
        ),
        "Payments": (
            f"The most used payment method is {PAYMENT_NAMES.get(top_payment, top_payment)}, "
            f"with {_compute_share(stats['payment'], top_payment):.0%} of the orders."
            if top_payment
            else "No order has a known payment method."
        ),
        "Data quality": (
            f"{stats['quality_checks_passed']} of {stats['quality_checks_total']} checks passed."
        ),
        "Concerns": " ".join(concern for concern, _ in concerns) or "None today.",
        "Recommendation": concerns[0][1] if concerns else "No action is needed.",
    }


def _compute_share(entries: list[Mapping[str, Any]], item: str | None) -> float:
    total = sum(entry["count"] for entry in entries)
    return sum(entry["count"] for entry in entries if entry["item"] == item) / max(
        total, 1
    )
