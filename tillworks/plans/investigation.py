"""Answer open-ended questions with an analyst that issues queries and inspects their results.

An analyst is a callable that takes the investigation context and the previous steps, and returns
the next ``Query`` or its final ``Advice``. Wrap an LLM in one to support arbitrary questions. The
built-in analyst needs no external service: it finds where a known issue type is concentrated,
answers the predefined business questions, and falls back to an overview otherwise.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.expressions import Scalar, is_in
from tillworks.operators.advice import (
    Advice,
    render_advice,
    compute_group_metrics,
    summarise_slices,
    topic_of,
)
from tillworks.operators.business import Slice, filter_by_slice
from tillworks.operators.frames import create_literal_df
from tillworks.operators.suites import DEFECTS
from tillworks.plans import adhoc
from tillworks.plans.catalog import REPORT, Catalog
from tillworks.plans.dashboards import ALL, build_slice

# View of metrics by segment, state, category, etc., which an analyst's SQL can also reference.
GROUP_METRICS = "group_figures"


class InvestigationContext(NamedTuple):
    """An analyst's initial input: the question and the schema of each table."""

    question: str
    tables: Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Query:
    """A SQL query requested by an analyst, with its purpose."""

    purpose: str
    sql: str
    parameters: Mapping[str, Scalar] = field(default_factory=dict)


@dataclass(frozen=True)
class Step:
    """An executed query with either its full result and output ``table``, or its error."""

    query: Query
    rows: DataFrame | None = None
    table: str | None = None
    error: str | None = None


Analyst = Callable[[InvestigationContext, Sequence[Step]], Query | Advice]


class IssueType(NamedTuple):
    """An issue's SQL predicates for eligible and affected orders, and its recommended action."""

    label: str
    population: str
    condition: str
    remedy: str


# Issue types supported by the built-in analyst, keyed by a regex matched against the question.
ISSUE_TYPES = {
    r"\blate\b|delay": IssueType(
        "Late deliveries",
        "delivery_status IN ('On Time', 'Late')",
        "delivery_status = 'Late'",
        "Add carrier capacity or promise later dates",
    ),
    r"\bslow\b.*deliver|deliver.*\bslow\b": IssueType(
        "Slow deliveries",
        "is_delivered",
        "delivery_speed_tier = 'Slow'",
        "Find closer sellers",
    ),
    r"cancel": IssueType(
        "Cancellations", "true", "is_canceled", "Check stock and product pages"
    ),
    r"unpaid|not paid": IssueType(
        "Unpaid orders", "true", DEFECTS["unpaid_orders"], "Check the payment feed"
    ),
}
DIMENSIONS = (
    "customer_state",
    "primary_category",
    "primary_payment_type",
    "order_month_num",
)

# Minimum case count and z-score for a group to be reported as an outlier.
MIN_CASES = 10
MIN_OUTLIER_SCORE = 3


def built_in_analyst(
    brief: InvestigationContext, steps: Sequence[Step]
) -> Query | Advice:
    """Choose a query from keywords in the question, then summarise its result as advice."""
    question = brief.question.lower()
    issue = next(
        (t for pattern, t in ISSUE_TYPES.items() if re.search(pattern, question)), None
    )
    topic = topic_of(question)
    if not steps:
        sql = f"SELECT * FROM {GROUP_METRICS} WHERE {is_in('breakdown', ('total', *topic.groups))}"
        return (
            _build_outlier_query(issue)
            if issue
            else Query(f"The figures behind {topic.name}", sql)
        )
    if steps[-1].error:
        raise RuntimeError(steps[-1].error)
    if issue:
        return _describe_concentration(issue, steps[-1])
    return render_advice(topic, summarise_slices(steps[-1].rows, ["chosen"]).first())


def agent_open_investigation(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    question: str = "Where do late deliveries come from?",
    analyst: Analyst = built_in_analyst,
    period: str = ALL,
    segment: str = ALL,
    state: str = ALL,
    category: str = ALL,
) -> DataFrame:
    """Investigate a question using the dashboard filters, and write the steps, answer and action.

    The filters apply to the wide order table and its group metrics. Each query's full result is
    written to the table named in ``evidence``, which later queries can read. There is no step
    limit: the loop runs until the analyst returns ``Advice``.
    """
    catalog = Catalog(spark, source, warehouse)
    steps: list[Step] = []
    with catalog.computed_once(REPORT) as report:
        orders = filter_by_slice(report, build_slice(period, segment, state, category))
        views = {
            REPORT: orders,
            GROUP_METRICS: compute_group_metrics(orders, {"chosen": Slice()}),
        }
        context = InvestigationContext(
            question,
            adhoc.get_schemas(catalog)
            | {GROUP_METRICS: dict(views[GROUP_METRICS].dtypes)},
        )
        while isinstance(response := analyst(context, tuple(steps)), Query):
            steps.append(
                _run_query(
                    catalog, response, views, f"investigation_evidence_{len(steps) + 1}"
                )
            )
    entries = [
        {"kind": "question", "text": question},
        *map(_step_to_record, steps),
        {"kind": "answer", "text": response.insight},
        {"kind": "action", "text": response.action},
    ]
    records = (
        {"step_no": step_no, **entry} for step_no, entry in enumerate(entries, start=1)
    )
    ddl = "step_no int, kind string, text string, statement string, evidence string, rows bigint"
    return catalog.store.overwrite(
        "investigation", create_literal_df(spark, records, ddl)
    )


def _run_query(
    catalog: Catalog, query: Query, views: Mapping[str, DataFrame], table: str
) -> Step:
    """Run a query against the full tables, capturing Spark errors so the analyst can retry."""
    try:
        result_df = adhoc.query(catalog, query.sql, query.parameters, views)
        return Step(query, catalog.store.overwrite(table, result_df), table)
    except PySparkException as error:
        return Step(query, error=str(error))


def _step_to_record(step: Step) -> dict[str, Scalar]:
    return {
        "kind": "query",
        "text": step.query.purpose,
        "statement": step.query.sql,
        "evidence": step.error or step.table,
        "rows": None if step.error else step.rows.count(),
    }


def _build_outlier_query(issue: IssueType) -> Query:
    """Build a query for cube groups whose issue rate is an outlier against every direct parent."""
    terms = ", ".join(
        f"if(grouping({name}) = 0, '{name} is ' || nvl(string({name}), 'missing'), NULL)"
        for name in DIMENSIONS
    )
    sql = f"""
        WITH counted AS (
            SELECT array_compact(array({terms})) AS terms,
                   count(*) AS orders, count_if({issue.condition}) AS cases
            FROM {REPORT} WHERE {issue.population} GROUP BY CUBE ({", ".join(DIMENSIONS)})
        ), compared AS (
            SELECT own.terms, own.orders, own.cases, wider.cases / wider.orders AS usual_rate
            FROM (SELECT *, explode(terms) AS term FROM counted WHERE cases >= {MIN_CASES}) own
            JOIN counted wider ON wider.terms = array_remove(own.terms, own.term)
        )
        SELECT array_join(terms, ' and ') AS place, size(terms) AS depth, orders, cases,
               max(usual_rate) AS usual_rate,
               min(zeroifnull(try_divide(
                   cases - orders * usual_rate, sqrt(orders * usual_rate * (1 - usual_rate))
               ))) AS surprise
        FROM compared GROUP BY terms, orders, cases"""
    outliers_sql = f"SELECT * FROM ({sql}) WHERE surprise >= {MIN_OUTLIER_SCORE}"
    return Query(f"{issue.label}: which groups stand out?", outliers_sql)


def _describe_concentration(issue: IssueType, step: Step) -> Advice:
    outlier = step.rows.orderBy(F.desc("surprise"), "place").first()
    if outlier is None:
        return Advice(
            f"{issue.label} are spread evenly over states, categories, payment types and months.",
            f"{issue.remedy} for all orders alike.",
        )
    return Advice(
        f"{issue.label} are most concentrated where {outlier.place}: {outlier.cases:,} of "
        f"{outlier.orders:,} orders, or {outlier.cases / outlier.orders:.1%}, against "
        f"{outlier.usual_rate:.1%} among similar ones. The table {step.table} lists every group that "
        f"stands out, {step.rows.count():,} in all.",
        f"{issue.remedy} where {outlier.place}, and then for the other groups listed.",
    )
