"""Explanations and recommended actions for data quality findings and daily insights."""

from pyspark.sql import DataFrame

from tillworks.functions.dates import weekday_name
from tillworks.functions.expressions import aliased_columns, translate
from tillworks.operators import insights
from tillworks.operators.frames import deduplicate_by_key, union_all
from tillworks.operators.rules import TRAFFIC_LIGHT_EXPR, validate
from tillworks.operators.suites import build_report_rules

# (meaning, action) templates keyed by finding. %1$s is the subject and %2$s is the metric value.
_MESSAGE_TEMPLATES = {
    "row_count": (
        "The report has %2$s rows, outside its bounds, so a load may be missing or doubled.",
        "Compare the ingestion audit with the deliveries, and reset the row bounds if they agree.",
    ),
    "not_null": (
        "%2$s rows have no %1$s, so they drop out of every figure that depends on it.",
        "Backfill %1$s from the source system and make it mandatory in the export.",
    ),
    "in_set": (
        "%2$s rows have an unknown %1$s, so the breakdowns show groups that nobody defined.",
        "Map the unknown values of %1$s to known ones, or add them to the allowed list.",
    ),
    "between": (
        "%2$s rows have a %1$s outside its plausible range, which distorts sums and means.",
        "Check the most extreme values of %1$s against the source, and quarantine the wrong ones.",
    ),
    "mean": (
        "The mean %1$s is %2$s, outside its usual range, so the fault lies in many rows.",
        "Check %1$s for a change of unit or currency, and for files that were loaded twice.",
    ),
    "segment_revenue": (
        "The %1$s segment brings the most revenue, %2$s.",
        "Design the next campaign for the %1$s segment.",
    ),
    "payment_revenue": (
        "Orders paid by %1$s bring the most revenue, %2$s.",
        "Monitor %1$s payments for failures, and negotiate their fees first.",
    ),
    "fastest_states": (
        "Delivery is fastest in state %1$s, at %2$s days on average.",
        "Advertise fast delivery to shoppers in state %1$s.",
    ),
    "slowest_states": (
        "Delivery is slowest in state %1$s, at %2$s days on average.",
        "Recruit sellers or add a carrier close to state %1$s.",
    ),
    "busiest_weekdays": (
        "The busiest day of the week is %1$s, with %2$s orders.",
        "Schedule promotions and extra staff for the busiest day, %1$s.",
    ),
    "value_by_delivery_speed": (
        "Orders in the %1$s delivery tier are worth the most, %2$s on average.",
        "Give the valuable orders of the %1$s tier priority handling.",
    ),
    "repeat_revenue_share": (
        "Returning buyers bring %2$s percent of the revenue.",
        "Grow the number of returning buyers with a voucher for every second order.",
    ),
}


def recommend_actions(report: DataFrame) -> DataFrame:
    """Return one recommendation per non-green rule and per insight's top-ranked item.

    ``figure`` is the supporting metric, ``meaning`` explains it and ``action`` says what to do.
    """
    quality_findings = validate(report, build_report_rules()).select(
        *aliased_columns(
            source="'quality'",
            finding="rule_kind",
            subject="column_name",
            light=TRAFFIC_LIGHT_EXPR,
            figure="coalesce(double(unexpected), double(observed))",
        )
    )
    findings = union_all(
        [quality_findings.filter("light <> 'green'"), _build_insight_findings(report)]
    )
    weekday_expr = weekday_name("try_cast(subject AS INT)")
    subject_expr = f"coalesce(if(finding = 'busiest_weekdays', {weekday_expr}, subject), 'unknown')"
    metric_expr = "coalesce(format_number(figure, '0.##########'), 'unknown')"

    def build_message_expr(index: int) -> str:
        template_expr = translate(
            "finding",
            {name: templates[index] for name, templates in _MESSAGE_TEMPLATES.items()},
        )
        return f"format_string({template_expr}, {subject_expr}, {metric_expr})"

    return findings.select(
        "*",
        *aliased_columns(meaning=build_message_expr(0), action=build_message_expr(1)),
    )


def _build_insight_findings(report: DataFrame) -> DataFrame:
    ranked = insights.answer_all(report).selectExpr(
        "insight AS finding",
        "coalesce(place, -avg_value) AS rank",
        "item AS subject",
        """CASE insight
            WHEN 'busiest_weekdays' THEN orders ELSE coalesce(double(revenue), avg_days, avg_value)
        END AS figure""",
    )
    top_ranked = deduplicate_by_key(
        ranked, "finding", "rank", "subject", "figure"
    ).drop("rank")
    slowest_state = insights.slowest_states(report, limit=1).selectExpr(
        "'slowest_states' AS finding", "customer_state AS subject", "avg_days AS figure"
    )
    revenue_shares = insights.repeat_revenue_share(report).selectExpr(
        "'repeat_revenue_share' AS finding",
        "buyer_group AS subject",
        "revenue_pct AS figure",
    )
    findings = union_all(
        [top_ranked, slowest_state, revenue_shares.filter("subject = 'returning'")]
    )
    return findings.selectExpr("'insights' AS source", "*")
