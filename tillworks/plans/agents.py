"""The three scheduled agents: an hourly monitor, a quality review and business insights.

Each writes its findings and appends one entry to the activity log. None calls an external
service; a notifier can consume the log instead.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import aliased_columns, translate
from tillworks.operators import audits, health, insights
from tillworks.operators.frames import create_literal_df
from tillworks.operators.rules import grade_results, validate
from tillworks.operators.suites import build_report_rules
from tillworks.plans.bookkeeping import log_activity, utc_now
from tillworks.plans.catalog import ACCOUNTS, BUYERS, REPORT, Catalog
from tillworks.plans.operations import ThresholdConfig, evaluate_thresholds
from tillworks.sources.schemas import RUN_LOG

_log = logging.getLogger(__name__)

_STATUS_BY_LIGHT = {"green": "success", "yellow": "warning", "red": "failure"}


class AgentError(RuntimeError):
    """Raised when an agent fails to complete."""


def run_monitor(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return traffic-light statuses for the latest runs, null keys, row counts and freshness."""
    return run_agent(
        "monitor",
        Catalog(spark, source, warehouse),
        ThresholdConfig(as_of or utc_now()),
    )


def quality_review_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Grade the wide order table on each rule, score it out of 100 and write the audit tables."""
    return run_agent(
        "quality",
        Catalog(spark, source, warehouse),
        ThresholdConfig(as_of or utc_now()),
    )


def insights_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute the five predefined business insights and write them partitioned by insight."""
    return run_agent(
        "insights",
        Catalog(spark, source, warehouse),
        ThresholdConfig(as_of or utc_now()),
    )


def run_agents(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    mode: Literal["all", "monitor", "quality", "insights"] = "all",
    as_of: datetime | None = None,
) -> DataFrame:
    """Run one agent or all three sequentially; a failed agent does not stop the others.

    If any agent fails, ``AgentError`` is raised after ``agent_outcomes`` has been written.
    """
    if mode != "all" and mode not in AGENTS:
        raise ValueError(
            f"mode must be all or one of {', '.join(AGENTS)}, not {mode!r}"
        )
    names = list(AGENTS) if mode == "all" else [mode]
    catalog = Catalog(spark, source, warehouse)
    with ExitStack() as stack:
        if mode == "all":
            try:
                stack.enter_context(materialise_shared_models(catalog))
            except Exception as error:
                _log.warning(
                    "The agents cannot share their models, so each tries alone: %r",
                    error,
                )
        outcomes = run_agents_sequentially(
            names, catalog, ThresholdConfig(as_of or utc_now())
        )
    if failed := outcomes.filter("NOT completed").collect():
        raise AgentError("; ".join(f"{row.agent_name}: {row.error}" for row in failed))
    return outcomes


def materialise_shared_models(catalog: Catalog) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the wide order table, with it and buyers computed once."""
    return catalog.computed_once(REPORT, steps=(ACCOUNTS, BUYERS))


def run_agents_sequentially(
    names: Sequence[str], catalog: Catalog, expected: ThresholdConfig
) -> DataFrame:
    """Run the agents and write one row each with its completion status and headline or error."""
    outcomes = []
    for name in names:
        try:
            findings = run_agent(name, catalog, expected)
            headline = findings.selectExpr(f"string({AGENTS[name].headline})").first()[
                0
            ]
            outcomes.append(
                {"agent_name": name, "completed": True, "headline": headline}
            )
        except Exception as error:
            _log.error("The %s agent failed: %r", name, error)
            outcomes.append(
                {"agent_name": name, "completed": False, "error": repr(error)}
            )
    ddl = "agent_name string, completed boolean, headline string, error string"
    return catalog.store.overwrite(
        "agent_outcomes", create_literal_df(catalog.spark, outcomes, ddl)
    )


def run_agent(name: str, catalog: Catalog, expected: ThresholdConfig) -> DataFrame:
    """Run an agent, log its outcome and return its findings."""
    agent = AGENTS[name]
    findings = agent.work(catalog, expected)
    log_entry = findings.agg(
        *aliased_columns(status=agent.status, summary=agent.summary)
    )
    log_activity(catalog.store, name, log_entry, expected.as_of)
    return findings


def _monitor(catalog: Catalog, expected: ThresholdConfig) -> DataFrame:
    findings = health.build_monitor_findings(
        catalog[RUN_LOG],
        catalog.visible_rows(REPORT),
        evaluate_thresholds(catalog, expected),
    )
    return catalog.store.overwrite("monitor_findings", findings)


def _review_quality(catalog: Catalog, expected: ThresholdConfig) -> DataFrame:
    with materialise_shared_models(catalog) as report:
        audit_tables = {
            "quality_grades": grade_results(validate(report, build_report_rules())),
            "critical_nulls": audits.profile_columns(report, audits.CRITICAL_COLUMNS),
            "value_distribution": audits.compute_value_distribution(report),
            "order_value_anomalies": audits.order_value_anomalies(report),
            "delivery_day_stats": audits.compute_delivery_day_stats(report),
            "threshold_checks": evaluate_thresholds(catalog, expected),
        }
        return catalog.store.overwrite_all(audit_tables)["quality_grades"]


def _find_insights(catalog: Catalog, _expected: ThresholdConfig) -> DataFrame:
    draft = catalog.store.draft(
        "insights", insights.answer_all(catalog[REPORT]), ["insight"]
    )
    catalog.store.publish(draft)
    return draft.rows


class Agent(NamedTuple):
    """An agent's task function and three aggregate expressions that summarise its findings."""

    work: Callable[[Catalog, ThresholdConfig], DataFrame]
    headline: str
    status: str
    summary: str


_OVERALL_LIGHT = "max(light) FILTER (WHERE check_kind = 'overall')"
_NON_GREEN_COUNT = "max(observed) FILTER (WHERE check_kind = 'overall')"
_SCORE = "max(quality_score)"
_FAILED_RULES = "count_if(light = 'red')"
_TOP_SEGMENT = "max(item) FILTER (WHERE insight = 'segment_revenue' AND place = 1)"

AGENTS = {
    "monitor": Agent(
        _monitor,
        headline=_OVERALL_LIGHT,
        status=translate(_OVERALL_LIGHT, _STATUS_BY_LIGHT),
        summary=f"format_string('Overall %s; checks not green: %d.', {_OVERALL_LIGHT}, {_NON_GREEN_COUNT})",
    ),
    "quality": Agent(
        _review_quality,
        headline=_SCORE,
        status=f"if({_FAILED_RULES} = 0, 'success', 'warning')",
        summary=f"format_string('Score %d of 100; failed rules: %d.', {_SCORE}, {_FAILED_RULES})",
    ),
    "insights": Agent(
        _find_insights,
        headline=_TOP_SEGMENT,
        status="'success'",
        summary=f"concat('Segment with the most revenue: ', coalesce({_TOP_SEGMENT}, 'none'), '.')",
    ),
}
