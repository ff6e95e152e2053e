"""Queries over the run log and activity log, and construction of new activity entries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import minute_label
from tillworks.functions.expressions import literal, aliased_columns
from tillworks.functions.numbers import mean
from tillworks.operators.frames import create_literal_df, rank_top_n, union_all
from tillworks.sources.schemas import MAX_SUMMARY_LENGTH

EXPECTED_JOBS = ("market_ingestion", "market_build", "market_backfill")
NO_RUNS = "no_runs_found"

_SUCCEEDED = "status = 'success'"
_RUN_MEASURES = ("duration_seconds", "rows_processed", "rows_per_second")


def compute_run_stats(run_log: DataFrame) -> DataFrame:
    """Return one row of run counts, success rate, and successful runs' duration and throughput."""
    totals = run_log.agg(
        *aliased_columns(
            total_runs="count(*)",
            successful_runs=f"count_if({_SUCCEEDED})",
            avg_duration=f"bigint({mean(f'if({_SUCCEEDED}, duration_seconds, NULL)', 0)})",
            avg_throughput=f"bigint({mean(f'if({_SUCCEEDED}, rows_per_second, NULL)', 0)})",
            max_rows="max(rows_processed)",
        )
    )
    # Unlike all other metrics, this rate uses half-even (banker's) rounding.
    success_rate = (
        "double(bround(100BD * successful_runs / greatest(total_runs, 1), 1))"
    )
    return totals.selectExpr("*", f"{success_rate} AS success_rate")


def get_run_history(run_log: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest runs across all jobs, with timestamps truncated to the minute."""
    newest_first = map(
        F.desc, ("run_date", "run_id", "pipeline_name", "status", *_RUN_MEASURES)
    )
    return rank_top_n(run_log, limit, *newest_first).withColumn(
        "run_date", F.expr(minute_label("run_date"))
    )


def get_latest_run(run_log: DataFrame) -> DataFrame:
    """Return one row for the latest run of any job, or ``unknown`` and zeros for an empty log."""
    column_specs = {
        "latest_status": ("status", "unknown"),
        "latest_run_date": ("run_date", ""),
        "latest_duration": ("duration_seconds", 0),
        "latest_rows": ("rows_processed", 0),
    }
    agg_exprs = {
        name: f"if(count(*) = 0, {literal(default)}, max({column}))"
        for name, (column, default) in column_specs.items()
    }
    return get_run_history(run_log, limit=1).agg(*aliased_columns(**agg_exprs))


def get_latest_run_per_job(
    run_log: DataFrame, expected_jobs: Sequence[str] = EXPECTED_JOBS
) -> DataFrame:
    """Return each job's latest run, with ``no_runs_found`` for ``expected_jobs`` that never ran."""
    runs = run_log.filter("pipeline_name IS NOT NULL").selectExpr(
        "pipeline_name AS job_name", "struct(run_date, run_id, status) AS run"
    )
    job_records = ({"job_name": name} for name in expected_jobs)
    jobs = create_literal_df(run_log.sparkSession, job_records, "job_name string")
    return (
        union_all([runs, jobs])
        .groupBy("job_name")
        .agg(*aliased_columns(run="max(run)"))
        .selectExpr(
            "job_name",
            "run.run_id",
            "run.run_date",
            f"if(run IS NULL, {literal(NO_RUNS)}, run.status) AS status",
        )
    )


def get_recent_activity(activity_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest activity entries, with timestamps truncated to the minute."""
    latest_entries = rank_top_n(
        activity_log, limit, F.desc("run_time"), F.desc("log_id")
    )
    return latest_entries.withColumn("run_time", F.expr(minute_label("run_time"))).drop(
        "log_id"
    )


def build_activity_entries(
    findings: DataFrame, agent_name: str, channel: str | None, run_time: datetime
) -> DataFrame:
    """Convert findings (``status`` and ``summary``) to activity log rows with new UUIDs."""
    return findings.selectExpr(
        "uuid() AS log_id",
        f"{literal(agent_name)} AS agent_name",
        f"{literal(run_time)} AS run_time",
        "status",
        f"left(summary, {MAX_SUMMARY_LENGTH}) AS summary",
        f"string({literal(channel)}) AS slack_channel",
    )
