"""Queries for the operations dashboard and the health console.

Table health checks only count materialised tables: a model that was never built is reported as
missing, even though other jobs could compute it on demand.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.domain import REPORT_ROW_RANGE
from tillworks.operators import health, logs
from tillworks.operators.frames import create_literal_df
from tillworks.operators.health import Threshold
from tillworks.plans.bookkeeping import utc_now
from tillworks.plans.catalog import MARKET_MODELS, REPORT, Catalog, open_table
from tillworks.sources.schemas import (
    ACTIVITY_LOG,
    MARKET_TABLES,
    RUN_LOG,
    TABLES,
    THRESHOLDS,
)

EXPECTED_TABLES = (*MARKET_TABLES, *MARKET_MODELS)

# Used when the caller passes no thresholds and the thresholds table does not exist.
DEFAULT_THRESHOLDS = (
    Threshold(
        REPORT, "order_id", *REPORT_ROW_RANGE, "ordered_at", max_freshness_hours=24
    ),
    Threshold(
        "raw_market_orders",
        "order_id",
        1,
        None,
        "order_purchase_timestamp",
        max_freshness_hours=6,
    ),
    Threshold("raw_market_order_payments", "order_id", 1, 100_000),
    Threshold("dim_market_customers", "customer_unique_id", 1_000),
)


class ThresholdConfig(NamedTuple):
    """The reference time for freshness checks and an optional override of the stored thresholds."""

    as_of: datetime
    thresholds: Sequence[Threshold] | None = None


def table_health(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return row counts for the nineteen marketplace tables, flagging empty and missing ones."""
    return count_tables(Catalog(spark, source, warehouse, views=()))


def grain_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count non-null grain keys in the raw and production tables to reconcile the two layers."""
    return count_grains(Catalog(spark, source, warehouse, views=()))


def production_row_total(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the rows with a non-null key across the five production tables."""
    tables = Catalog(spark, source, warehouse).find_all(health.PRODUCTION_GRAINS)
    return health.count_production_rows(spark, tables)


def data_freshness(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest order timestamp in the wide order table."""
    return health.get_data_freshness(open_table(REPORT, spark, source, warehouse))


def operations_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write one JSON record with table, run and freshness metrics and an overall health score."""
    return write_operations_summary(
        Catalog(spark, source, warehouse, views=()), as_of or utc_now()
    )


def health_console(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the console's stored row counts and recent activity, and return the health score."""
    return refresh_console(Catalog(spark, source, warehouse, views=()))


def active_thresholds(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the active row-count bounds from the thresholds table."""
    active_df = health.get_active_thresholds(
        open_table(THRESHOLDS, spark, source, warehouse)
    )
    return active_df.select("table_name", "min_rows", "max_rows")


def check_thresholds(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check each table against its active row-count and freshness thresholds."""
    return evaluate_thresholds(
        Catalog(spark, source, warehouse), ThresholdConfig(as_of or utc_now())
    )


def run_stats(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the run count, the success rate and performance metrics for successful runs."""
    return logs.compute_run_stats(open_table(RUN_LOG, spark, source, warehouse))


def run_history(
    spark: SparkSession, source: str, warehouse: str | None = None, limit: int = 30
) -> DataFrame:
    """Return the latest runs across all jobs."""
    return logs.get_run_history(open_table(RUN_LOG, spark, source, warehouse), limit)


def latest_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest run across all jobs."""
    return logs.get_latest_run(open_table(RUN_LOG, spark, source, warehouse))


def latest_run_per_job(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest run of each job, with a placeholder for expected jobs that never ran."""
    return logs.get_latest_run_per_job(open_table(RUN_LOG, spark, source, warehouse))


def recent_activity(
    spark: SparkSession, source: str, warehouse: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest activity log entries."""
    return logs.get_recent_activity(
        open_table(ACTIVITY_LOG, spark, source, warehouse), limit
    )


def count_tables(catalog: Catalog) -> DataFrame:
    """Compute ``table_health`` using an existing catalog."""
    return health.check_table_health(catalog.spark, catalog.find_all(EXPECTED_TABLES))


def count_grains(catalog: Catalog) -> DataFrame:
    """Compute ``grain_counts`` using an existing catalog."""
    tables = catalog.find_all(health.RAW_GRAINS | health.PRODUCTION_GRAINS)
    return health.count_grain_keys(catalog.spark, tables)


def write_operations_summary(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Write ``operations_summary`` using an existing catalog."""
    summary_df = health.build_operations_summary(
        catalog.find_all(EXPECTED_TABLES), catalog[RUN_LOG], as_of
    )
    stored_df = catalog.store.overwrite(
        "operations_summary", summary_df, file_format="json"
    )
    return stored_df.drop("tables", "checked_at")


def refresh_console(catalog: Catalog) -> DataFrame:
    """Refresh ``health_console`` using an existing catalog."""
    panels = catalog.store.overwrite_all(
        {
            "table_health": count_tables(catalog),
            "recent_activity": logs.get_recent_activity(catalog[ACTIVITY_LOG]),
        }
    )
    return health.build_health_console(
        panels["table_health"], catalog.visible_rows(REPORT)
    )


def evaluate_thresholds(catalog: Catalog, config: ThresholdConfig) -> DataFrame:
    """Run ``check_thresholds`` using an existing catalog."""
    thresholds = None if config.thresholds else catalog.find(THRESHOLDS)
    if thresholds is None:
        rows = (
            threshold._asdict() for threshold in config.thresholds or DEFAULT_THRESHOLDS
        )
        thresholds = create_literal_df(catalog.spark, rows, TABLES[THRESHOLDS].ddl)
    return health.threshold_checks(thresholds, catalog.find, config.as_of)
