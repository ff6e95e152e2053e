"""Marketplace batch job: ingest, rebuild, validate, and publish the report if validation passes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import aliased_columns
from tillworks.functions.numbers import to_money
from tillworks.operators.daily_report import report_totals
from tillworks.operators.frames import combine_summaries
from tillworks.operators.rules import Rule, enforce_quality_gate, summarise_quality
from tillworks.operators.suites import build_report_rules
from tillworks.plans.archive import replayed_landing
from tillworks.plans.bookkeeping import logged_run, utc_now
from tillworks.plans.catalog import MARKET_MODELS, REPORT
from tillworks.plans.ingestion import load_new_files
from tillworks.plans.models import stage_models
from tillworks.plans.quality import (
    REPORT_VALIDATION_RESULTS,
    validate_and_write_results,
)
from tillworks.plans.reporting import append_daily_report
from tillworks.sources.landing import list_landing_folder
from tillworks.sources.schemas import MARKET_TABLES
from tillworks.sources.warehouse import Warehouse


def run_market_batch(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    source: str | None = None,
    run_time: datetime | None = None,
    rules: Sequence[Rule] | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load new files from a landing folder, then rebuild and validate the marketplace models.

    Returns a single-row run summary. A failed file does not abort the run. If a quality rule fails,
    the previous version of the wide order table stays published (none is if no run has passed yet),
    no daily report is written, and the run is logged as failed.
    """
    store = Warehouse(spark, warehouse, source).rooted()
    store.withhold(REPORT)
    run_time = run_time or utc_now()
    with logged_run(store, "market_ingestion", run_time) as run:
        load_summary = _load_new_files(store, landing)
        run.rows_processed = load_summary.first().rows_loaded
    with logged_run(store, "market_build", run_time) as run:
        staged_models = stage_models(store, MARKET_MODELS)
        report = staged_models.pop(REPORT)
        validation_df = validate_and_write_results(
            store, REPORT_VALIDATION_RESULTS, report.rows, rules or build_report_rules()
        )
        store.publish_all(staged_models.values())
        if validation_df.first().suite_passed:
            store.publish(report)
            append_daily_report(store, report.rows, run_time, validation_df)
        else:
            run.status = "failed"
        run.rows_processed = report.rows.count()
    if raise_on_failure:
        enforce_quality_gate(validation_df)
    return combine_summaries(
        load_summary,
        report_totals(report.rows).selectExpr(
            "total_orders AS report_rows",
            f"{to_money('total_revenue')} AS delivered_revenue",
            "latest_order_at",
        ),
        summarise_quality(validation_df).selectExpr(
            "rules_passed",
            "rules_failed",
            "if(suite_passed, 'success', 'failed') AS status",
            "suite_passed AS published",
        ),
    )


def run_archived_market_batch(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the marketplace job on the archived files."""
    with replayed_landing(spark, source, MARKET_TABLES, new_to=warehouse) as landing:
        return run_market_batch(
            spark, landing, warehouse, source, run_time, raise_on_failure=False
        )


def _load_new_files(store: Warehouse, landing: str) -> DataFrame:
    """Load unprocessed files and return a single-row summary of file and row counts."""
    files = list_landing_folder(store.spark, landing, MARKET_TABLES)
    return load_new_files(store, files, dict.fromkeys(MARKET_TABLES, "append")).agg(
        *aliased_columns(
            files_loaded="count_if(status = 'loaded')",
            files_failed="count_if(status = 'failed')",
            rows_loaded="coalesce(sum(rows_loaded), 0)",
        )
    )
