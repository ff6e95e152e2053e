"""Warehouse health monitoring: row counts, thresholds, scores and red/yellow/green statuses.

``tables`` maps each table name to its DataFrame. Missing tables are ``None`` and treated as empty.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import seconds_between
from tillworks.functions.expressions import (
    explode_records,
    identifier,
    is_in,
    literal,
    aliased_columns,
)
from tillworks.operators import logs
from tillworks.operators.frames import create_literal_df, combine_summaries, union_all
from tillworks.operators.suites import build_console_checklist

Tables = Mapping[str, DataFrame | None]

_THRESHOLD_RESULT_SCHEMA = (
    "table_name string, min_rows bigint, max_rows bigint, grain_count bigint, "
    "rows_ok boolean, age_seconds bigint, fresh_ok boolean"
)

MONITORED_JOBS = ("market_ingestion", "market_build")
MONITORED_KEYS = ("order_id", "customer_id")
MIN_HEALTHY_SCORE = 80

# Maps a table name prefix to the (stage, layer) labels shown on the dashboards.
LAYER_LABELS = {
    "raw": ("Ingestion", "Raw"),
    "stg": ("Transformation", "Staging"),
    "dim": ("Modeling", "Dimension"),
    "fct": ("Modeling", "Fact"),
    "rpt": ("Analytics Layer", "Reporting"),
}

# The grain column of each table.
RAW_GRAINS = {
    "raw_market_orders": "order_id",
    "raw_market_customers": "customer_id",
    "raw_market_order_items": "order_id",
    "raw_market_order_payments": "order_id",
    "raw_market_products": "product_id",
    "raw_market_sellers": "seller_id",
}
PRODUCTION_GRAINS = {
    "fct_market_orders": "order_id",
    "dim_market_customers": "customer_unique_id",
    "dim_market_products": "product_id",
    "dim_market_sellers": "seller_id",
    "rpt_market_orders": "order_id",
}
_REPORT = "rpt_market_orders"


class Threshold(NamedTuple):
    """A row of the thresholds table, holding one table's row count and freshness limits."""

    table_name: str
    grain_column: str
    min_rows: int | None = None
    max_rows: int | None = None
    time_column: str | None = None
    max_freshness_hours: int | None = None
    is_active: bool = True


def check_table_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each table's stage, layer and row count, and whether it is healthy (non-empty)."""
    return _build_table_inventory(spark, tables).select(
        "table_name", "stage", "layer", "row_count", "healthy"
    )


def count_grain_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count non-null (not distinct) grain keys per raw and production table, with group totals."""
    counts = union_all(
        _compute_table_stats(spark, tables[name], grain).selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(group)} AS table_group",
            f"{literal(grain)} AS grain_column",
            "grain_count",
        )
        for group, grains in (("raw", RAW_GRAINS), ("prod", PRODUCTION_GRAINS))
        for name, grain in grains.items()
    )
    return counts.selectExpr(
        "*", "sum(grain_count) OVER (PARTITION BY table_group) AS group_total"
    )


def count_production_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row with the count of non-null grain keys across the five production tables."""
    counts = (
        _compute_table_stats(spark, tables[name], grain)
        for name, grain in PRODUCTION_GRAINS.items()
    )
    return union_all(counts).agg(*aliased_columns(prod_total="sum(grain_count)"))


def get_data_freshness(report: DataFrame) -> DataFrame:
    """Return one row with the latest order timestamp."""
    return report.agg(*aliased_columns(latest_order_at="max(ordered_at)"))


def build_operations_summary(
    tables: Tables, run_log: DataFrame, checked_at: datetime
) -> DataFrame:
    """Summarise table health, runs and freshness in one row, with a nested array of table stats.

    The health score gives up to 60 points for non-empty tables and 40 for successful runs.
    """
    table_struct = "struct(table_name, stage, row_count, healthy)"
    table_summary = _build_table_inventory(run_log.sparkSession, tables).agg(
        *aliased_columns(
            healthy_tables="int(count_if(healthy))",
            prod_total="sum(grain_count)",
            rpt_rows=f"sum(if(table_name = '{_REPORT}', row_count, 0))",
            latest_data="CAST(max(latest_at) AS DATE)",
            tables=f"sort_array(collect_list({table_struct}))",
        )
    )
    latest_run = logs.get_latest_run(run_log)
    score_expr = (
        f"double(healthy_tables) / {len(tables)} * 60 + success_rate / 100 * 40"
    )
    return combine_summaries(
        table_summary, logs.compute_run_stats(run_log), latest_run
    ).selectExpr(
        f"int(floor({score_expr})) AS health_score",
        "healthy_tables",
        "success_rate",
        "avg_duration",
        "avg_throughput",
        "prod_total",
        "rpt_rows",
        "latest_data",
        *latest_run.columns,
        "tables",
        f"{literal(checked_at)} AS checked_at",
    )


def build_health_console(table_counts: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row with the console checks and a score weighting checks and table health equally.

    ``table_counts`` is the result of ``check_table_health``.
    """
    table_summary = table_counts.agg(
        *aliased_columns(healthy_tables="int(count_if(healthy))", tables="count(*)")
    )
    score_expr = "double(healthy_tables) / tables * 50 + double(checks_passed) / checks_total * 50"
    return (
        combine_summaries(build_console_checklist(report), table_summary)
        .selectExpr("*", f"int(floor({score_expr})) AS health_score")
        .selectExpr(
            "*",
            f"if(health_score >= {MIN_HEALTHY_SCORE}, 'Healthy', 'Warning') AS verdict",
        )
        .drop("tables", "checks_total")
    )


def get_active_thresholds(thresholds: DataFrame) -> DataFrame:
    """Return the active thresholds."""
    return thresholds.filter("is_active")


def threshold_checks(
    thresholds: DataFrame,
    load_table: Callable[[str], DataFrame | None],
    as_of: datetime,
) -> DataFrame:
    """Return the row count and freshness check results, one row per active threshold.

    ``thresholds`` has one ``Threshold`` row per monitored table. Active rows are collected to the
    driver to determine which tables to read with ``load_table``. Null bounds are not checked.
    """
    spark = thresholds.sparkSession
    results = [create_literal_df(spark, [], _THRESHOLD_RESULT_SCHEMA)]
    for threshold in get_active_thresholds(thresholds).collect():
        table_stats = _compute_table_stats(
            spark,
            load_table(threshold.table_name),
            threshold.grain_column,
            threshold.time_column,
        )
        check_inputs = table_stats.selectExpr(
            f"{literal(threshold.table_name)} AS table_name",
            f"bigint({literal(threshold.min_rows)}) AS min_rows",
            f"bigint({literal(threshold.max_rows)}) AS max_rows",
            f"bigint({literal(threshold.max_freshness_hours)}) * 3600 AS max_age",
            "grain_count",
            f"{seconds_between('latest_at', literal(as_of))} AS age_seconds",
        )
        results.append(
            check_inputs.selectExpr(
                "*",
                "(grain_count < min_rows OR grain_count > max_rows) IS NOT TRUE AS rows_ok",
                "if(max_age IS NULL, NULL, (age_seconds <= max_age) IS TRUE) AS fresh_ok",
            ).drop("max_age")
        )
    return union_all(results)


def build_monitor_findings(
    run_log: DataFrame,
    report: DataFrame,
    threshold_results: DataFrame,
    jobs: Sequence[str] = MONITORED_JOBS,
) -> DataFrame:
    """Return a red/yellow/green status per check, plus an ``overall`` row with the worst status.

    A failed latest run, a null key or a row count out of bounds is red. Stale data or a job that
    never ran is yellow.
    """

    def build_finding(
        kind: str, subject: str, observed: str, status_cases: str
    ) -> dict[str, str]:
        return {
            "check_kind": literal(kind),
            "subject": subject,
            "observed": f"bigint({observed})",
            "light": f"CASE {status_cases} ELSE 'green' END",
        }

    run_status_cases = f"WHEN status = 'failed' THEN 'red' WHEN status = '{logs.NO_RUNS}' THEN 'yellow'"
    latest_runs = logs.get_latest_run_per_job(
        run_log.filter(is_in("pipeline_name", jobs)), jobs
    )
    null_counts = report.agg(
        *aliased_columns(**{key: f"count_if({key} IS NULL)" for key in MONITORED_KEYS})
    )
    null_key_findings = (
        build_finding("null_keys", literal(key), key, f"WHEN {key} > 0 THEN 'red'")
        for key in MONITORED_KEYS
    )
    threshold_findings = [
        build_finding(
            "rows", "table_name", "grain_count", "WHEN NOT rows_ok THEN 'red'"
        ),
        build_finding(
            "freshness", "table_name", "age_seconds", "WHEN NOT fresh_ok THEN 'yellow'"
        ),
    ]
    checks = union_all(
        [
            latest_runs.select(
                *aliased_columns(
                    **build_finding("run", "job_name", "NULL", run_status_cases)
                )
            ),
            null_counts.selectExpr(explode_records(null_key_findings)),
            threshold_results.selectExpr(explode_records(threshold_findings)),
        ]
    )
    # There are few findings, so collect them into an array to compute the overall row in the same pass.
    overall_status_cases = "WHEN bool_or(light = 'red') THEN 'red' WHEN bool_or(light = 'yellow') THEN 'yellow'"
    overall = build_finding(
        "overall", "'all'", "count_if(light <> 'green')", overall_status_cases
    )
    return checks.agg(
        *aliased_columns(checks="collect_list(struct(*))", **overall)
    ).selectExpr(f"inline(array_append(checks, struct({', '.join(overall)})))")


def _compute_table_stats(
    spark: SparkSession,
    df: DataFrame | None,
    grain_column: str | None = None,
    time_column: str | None = None,
) -> DataFrame:
    """Return one row with ``row_count``, ``grain_count`` and ``latest_at`` (max ``time_column``)."""
    if df is None:
        df = spark.range(0)
        grain_column = None
        time_column = None
    return df.agg(
        *aliased_columns(
            row_count="count(*)",
            grain_count=f"count({identifier(grain_column)})" if grain_column else "0L",
            latest_at=f"CAST({f'max({identifier(time_column)})' if time_column else 'NULL'} AS TIMESTAMP_NTZ)",
        )
    )


def _build_table_inventory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the dashboard labels and statistics for each table, scanning each table once."""
    table_stats = []
    for name, df in tables.items():
        stage, layer = LAYER_LABELS.get(name[:3], LAYER_LABELS["rpt"])
        time_column = "ordered_at" if name == _REPORT else None
        table_stats.append(
            _compute_table_stats(
                spark, df, PRODUCTION_GRAINS.get(name), time_column
            ).selectExpr(
                f"{literal(name)} AS table_name",
                f"{literal(stage)} AS stage",
                f"{literal('Unknown' if df is None else layer)} AS layer",
                "*",
                "row_count > 0 AS healthy",
            )
        )
    return union_all(table_stats)
