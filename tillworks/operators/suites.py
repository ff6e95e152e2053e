"""Data quality rule suites and checklists for the shop and marketplace order tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillworks import domain
from tillworks.functions.expressions import (
    explode_records,
    is_in,
    literal,
    aliased_columns,
    in_range,
)
from tillworks.operators.rules import (
    Rule,
    expect_between,
    expect_in_set,
    expect_mean_between,
    expect_not_null,
    expect_row_count,
    expect_unique,
)
from tillworks.operators.trends import with_order_month

Range = tuple[int | None, int | None]

MAX_ZERO_VALUE_ORDERS = 999

# Row-level defect predicates for the wide order table. A null status is missing, not invalid.
DEFECTS = {
    "null_order_ids": "order_id IS NULL",
    "null_customers": "customer_id IS NULL",
    "null_dates": "ordered_at IS NULL",
    "unknown_buyers": "customer_unique_id IS NULL",
    "negative_values": "total_order_value < 0",
    "zero_values": "total_order_value = 0",
    "invalid_statuses": f"NOT {is_in('order_status', domain.ORDER_STATUSES)}",
    "odd_delivery_days": f"NOT {in_range('days_to_deliver', *domain.DELIVERY_DAYS_RANGE)}",
    "unpaid_orders": "total_payment_value IS NULL",
}

_ZERO_TOLERANCE_DEFECTS = (
    "null_order_ids",
    "null_customers",
    "null_dates",
    "negative_values",
    "invalid_statuses",
)


def build_orders_gate_rules(
    amount_range: Range = domain.SHOP_AMOUNT_RANGE,
) -> list[Rule]:
    """Build the four rules the shop fact table must pass before the daily report is published."""
    return [
        expect_not_null("order_id"),
        expect_unique("order_id"),
        expect_in_set("status", domain.SHOP_STATUSES),
        expect_between("order_amount", *amount_range),
    ]


def build_orders_rules(
    amount_range: Range = domain.SHOP_AMOUNT_RANGE, rows: Range = domain.SHOP_ROW_RANGE
) -> list[Rule]:
    """Build the quality gate rules plus checks for a non-null customer and the row count."""
    return [
        *build_orders_gate_rules(amount_range),
        expect_not_null("customer_name"),
        expect_row_count(*rows),
    ]


def build_report_rules(
    rows: Range = domain.REPORT_ROW_RANGE,
    value_range: Range = domain.ORDER_VALUE_RANGE,
    mean_value_range: Range = domain.MEAN_ORDER_VALUE_RANGE,
    delivery_days_range: Range = domain.DELIVERY_DAYS_RANGE,
    mostly: float = 0.95,
) -> list[Rule]:
    """Build the thirteen rules for the wide order table; three use the ``mostly`` threshold."""
    return [
        expect_row_count(*rows),
        *map(
            expect_not_null, ("order_id", "customer_id", "order_status", "ordered_at")
        ),
        expect_in_set("order_status", domain.ORDER_STATUSES),
        expect_between("total_order_value", *value_range),
        expect_mean_between("total_order_value", *mean_value_range),
        expect_in_set("delivery_speed_tier", domain.SPEED_TIERS),
        expect_between("days_to_deliver", *delivery_days_range, mostly),
        expect_in_set("customer_segment", domain.SEGMENTS, mostly),
        expect_in_set("primary_payment_type", domain.PAYMENT_NAMES, mostly),
        expect_between("total_payment_value", *value_range),
    ]


def defect_count_exprs(*names: str) -> dict[str, str]:
    """Return aggregate expressions that count the rows matching each of the named ``DEFECTS``."""
    return {name: f"count_if({DEFECTS[name]})" for name in names}


def compute_quality_metrics(report: DataFrame) -> DataFrame:
    """Return one row with the order count and the defect counts used by the checklist."""
    counts = defect_count_exprs(*_ZERO_TOLERANCE_DEFECTS, "zero_values")
    return report.agg(*aliased_columns(total_orders="count(order_id)", **counts))


def build_quality_checklist(
    report: DataFrame,
    rows: Range = domain.REPORT_ROW_RANGE,
    max_zero_values: int = MAX_ZERO_VALUE_ORDERS,
) -> DataFrame:
    """Return the seven operations dashboard checks, one per row, with the number that passed."""
    bounds_by_metric: Mapping[str, Range] = {
        "total_orders": rows,
        **dict.fromkeys(_ZERO_TOLERANCE_DEFECTS, (0, 0)),
        "zero_values": (0, max_zero_values),
    }
    checks = {
        metric: in_range(metric, *bounds) for metric, bounds in bounds_by_metric.items()
    }
    results_expr = explode_records(
        {"metric": literal(metric), "observed": metric, "passed": passed}
        for metric, passed in checks.items()
    )
    return compute_quality_metrics(report).selectExpr(
        results_expr, _checks_passed_expr(checks.values())
    )


def build_console_checklist(
    report: DataFrame, min_rows: int = domain.REPORT_ROW_RANGE[0]
) -> DataFrame:
    """Return one row with the row count, latest order date and five health console checks."""
    checks = {
        "enough_rows": f"count(*) >= {literal(min_rows)}",
        "order_ids_filled": f"count_if({DEFECTS['null_order_ids']}) = 0",
        "customers_filled": f"count_if({DEFECTS['null_customers']}) = 0",
        "dates_filled": f"count_if({DEFECTS['null_dates']}) = 0",
        "no_negative_values": f"count_if({DEFECTS['negative_values']}) = 0",
    }
    return report.agg(
        *aliased_columns(
            total_rows="count(*)", latest_data="CAST(max(ordered_at) AS DATE)", **checks
        )
    ).selectExpr("*", _checks_passed_expr(checks), f"{len(checks)} AS checks_total")


def count_defects_by_month(report: DataFrame) -> DataFrame:
    """Count defects by order month to show when bad data appeared; null is its own group."""
    counts = defect_count_exprs(
        "null_customers",
        "unknown_buyers",
        "negative_values",
        "zero_values",
        "invalid_statuses",
        "odd_delivery_days",
        "unpaid_orders",
    )
    by_month = with_order_month(report).groupBy("order_month")
    return by_month.agg(*aliased_columns(total_orders="count(*)", **counts))


def _checks_passed_expr(checks: Iterable[str]) -> str:
    return f"{' + '.join(f'int({check})' for check in checks)} AS checks_passed"
