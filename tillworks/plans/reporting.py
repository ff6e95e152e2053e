"""Jobs that build the daily report and its individual sections."""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import daily_report as statistics
from tillworks.operators.frames import create_literal_df
from tillworks.operators.rules import validate
from tillworks.operators.suites import build_report_rules
from tillworks.plans.bookkeeping import utc_now
from tillworks.plans.catalog import REPORT, Catalog, open_table
from tillworks.sources.warehouse import Warehouse

DAILY_REPORT = "daily_report"
NARRATIVE = "daily_report_narrative"

NarrativeWriter = Callable[[Mapping[str, Any]], Mapping[str, str]]


def append_daily_report(
    store: Warehouse,
    report_df: DataFrame,
    run_time: datetime,
    verdicts: DataFrame | None = None,
    tag: str = "",
) -> DataFrame:
    """Append one JSON statistics record. Pass ``verdicts`` to skip revalidating ``report_df``."""
    verdicts = (
        validate(report_df, build_report_rules()) if verdicts is None else verdicts
    )
    record_df = statistics.build_report_record(report_df, verdicts, run_time)
    return store.append(DAILY_REPORT, record_df, tag, file_format="json")


def daily_report(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the daily statistics record and return its metrics by section and item."""
    return statistics.unpivot_report_metrics(
        _generate_daily_report(Catalog(spark, source, warehouse), run_time)
    )


def daily_report_narrative(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
    writer: NarrativeWriter = statistics.plain_language,
) -> DataFrame:
    """Write a summary of the daily statistics for the owner, with concerns and a recommendation.

    ``writer`` converts the statistics record into paragraphs keyed by heading. The default is
    rule-based; pass a function that calls a language model for free-form text.
    """
    catalog = Catalog(spark, source, warehouse)
    paragraphs = writer(
        _generate_daily_report(catalog, run_time).first().asDict(recursive=True)
    )
    rows = (
        {"place": position, "heading": heading, "text": text}
        for position, (heading, text) in enumerate(paragraphs.items(), start=1)
    )
    narrative_df = create_literal_df(
        spark, rows, "place int, heading string, text string"
    )
    return catalog.store.overwrite(NARRATIVE, narrative_df)


def report_totals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the daily report totals."""
    return statistics.report_totals(open_table(REPORT, spark, source, warehouse))


def report_status_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per status, including null."""
    return statistics.compute_section_counts(
        open_table(REPORT, spark, source, warehouse), "status"
    )


def report_delivery_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count delivered orders per delivery speed tier."""
    return statistics.compute_section_counts(
        open_table(REPORT, spark, source, warehouse), "delivery"
    )


def report_segment_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per customer segment, including null."""
    return statistics.compute_section_counts(
        open_table(REPORT, spark, source, warehouse), "segment"
    )


def report_payment_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per primary payment type, including null."""
    return statistics.compute_section_counts(
        open_table(REPORT, spark, source, warehouse), "payment"
    )


def _generate_daily_report(catalog: Catalog, run_time: datetime | None) -> DataFrame:
    rule_columns = {rule.column for rule in build_report_rules()} - {"*"}
    with catalog.computed_once(
        REPORT, sorted(rule_columns | {"is_delivered"})
    ) as report_df:
        return append_daily_report(catalog.store, report_df, run_time or utc_now())
