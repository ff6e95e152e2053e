from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import collect_as_map, collect_rows, write_source
from tillworks import cli
from tillworks.operators import health, logs
from tillworks.operators.frames import create_literal_df
from tillworks.plans import agents, models, operations
from tillworks.sources.schemas import TABLES
from tillworks.sources.warehouse import Warehouse

AS_OF = datetime(2025, 1, 1, 7)


def run_log(spark, *statuses):
    return create_literal_df(
        spark, ({"status": status} for status in statuses), TABLES["run_log"].ddl
    )


def test_unbuilt_model_is_reported_as_missing(spark, sources, warehouse):
    models.dim_market_sellers(spark, sources["awkward"], warehouse)
    health_df = operations.table_health(spark, sources["awkward"], warehouse)
    assert collect_rows(health_df, "layer", "healthy") == {
        ("Raw", True): 7,
        ("Dimension", True): 1,
        ("Unknown", False): 11,
    }
    grain_counts_df = operations.grain_counts(spark, sources["awkward"], warehouse)
    assert (
        collect_as_map(grain_counts_df, "table_name", "grain_count")[
            "rpt_market_orders"
        ]
        == 0
    )


def test_corrupt_table_raises_instead_of_reporting_zero_rows(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path / "source")
    # Simulate a corrupt Parquet file.
    Path(source, "raw_market_sellers.parquet").write_text("not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        operations.table_health(spark, source, warehouse).collect()


def test_summary_and_console_health_scores(spark, report_of):
    tables = {f"raw_{n}": spark.range(1) for n in range(18)} | {"raw_missing": None}
    runs = run_log(spark, "failed", *["success"] * 9)
    summary = health.build_operations_summary(tables, runs, AS_OF).first()
    console = health.build_health_console(
        health.check_table_health(spark, tables), report_of({})
    ).first()
    assert (summary.health_score, len(summary.tables), summary.checked_at) == (
        92,
        19,
        AS_OF,
    )
    assert (console.checks_passed, console.health_score, console.verdict) == (
        4,
        87,
        "Healthy",
    )


@pytest.mark.parametrize(("successes", "rate"), [(1, 6.2), (3, 18.8)])
def test_success_rate_rounds_half_to_even(spark, successes, rate):
    runs = run_log(spark, *["success"] * successes, *["Success"] * (16 - successes))
    assert logs.compute_run_stats(runs).first().success_rate == rate


def test_latest_run_is_unknown_only_for_empty_log(spark):
    assert logs.get_latest_run(run_log(spark)).first() == ("unknown", "", 0, 0)
    assert logs.get_latest_run(run_log(spark, None)).first() == (None, None, None, None)


def test_stored_thresholds_replace_defaults(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_orders=[(1, None, "2025-01-01 06:00:00"), (None,)],
        table_thresholds=[
            ("raw_orders", "order_id", 1, 1, "order_date", 1, True),
            ("stg_orders", "order_id", 2, None, "order_date", 6, True),
            ("raw_customers", "customer_id", None, None, "created_at", 6, True),
            ("run_log", "no_such_column", 1, 1, None, None, False),
        ],
    )
    assert set(
        collect_rows(operations.check_thresholds(spark, source, as_of=AS_OF))
    ) == {
        ("raw_orders", 1, 1, 1, True, 3600, True),
        ("stg_orders", 2, None, 1, False, 7 * 3600, False),
        ("raw_customers", None, None, 0, True, None, False),
    }
    assert set(collect_rows(operations.active_thresholds(spark, source))) == {
        ("raw_orders", 1, 1),
        ("stg_orders", 2, None),
        ("raw_customers", None, None),
    }


def test_unbuilt_models_are_unhealthy(spark, sources):
    health_df = operations.table_health(spark, sources["awkward"])
    assert collect_rows(health_df, "layer", "healthy") == {
        ("Raw", True): 7,
        ("Unknown", False): 12,
    }


@pytest.mark.parametrize(
    ("build_status", "light", "logged"),
    [
        ("running", "green", "success"),
        (None, "yellow", "warning"),
        ("failed", "red", "failure"),
    ],
)
def test_monitor_logs_most_severe_status(
    spark, tmp_path, warehouse, build_status, light, logged
):
    runs = [
        ("1", "market_ingestion", "2024-01-01", "failed"),
        ("2", "market_ingestion", "2024-02-01"),
    ]
    if build_status:
        runs.append(("3", "market_build", None, build_status))
    source = write_source(tmp_path / "source", run_log=runs, table_thresholds=[])
    findings = agents.run_monitor(spark, source, warehouse, AS_OF)
    assert collect_as_map(findings, "subject", "light")["market_build"] == light
    outcome = agents.run_agents(spark, source, warehouse, mode="monitor", as_of=AS_OF)
    assert outcome.collect() == [("monitor", True, light, None)]
    log = Warehouse(spark, warehouse).read("agent_activity_log")
    assert collect_rows(log, "agent_name", "run_time", "status") == {
        ("monitor", AS_OF, logged): 2
    }


def test_agent_failure_does_not_stop_other_agents(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "source", raw_market_orders=[("o",)])
    # Simulate a corrupt Parquet file.
    Path(source, "run_log.parquet").write_text("not a Parquet file")
    assert cli.main(["run_agents", "--source", source, "--warehouse", warehouse]) == 1
    outcomes = Warehouse(spark, warehouse).read("agent_outcomes")
    assert collect_as_map(outcomes, "agent_name", "completed") == {
        "monitor": False,
        "quality": True,
        "insights": True,
    }
    store = Warehouse(spark, warehouse)
    logged_agents = collect_rows(store.read("agent_activity_log"), "agent_name")
    assert logged_agents == {("quality",): 1, ("insights",): 1}
    assert collect_as_map(
        store.read("critical_nulls"), "column_name", "null_count"
    ) == {
        "order_id": 0,
        "customer_id": 1,
        "ordered_at": 1,
        "total_order_value": 0,
    }
    assert store.read("order_value_anomalies").count() == 1
