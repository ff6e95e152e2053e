from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import collect_as_map, write_landing_file, collect_rows, write_source
from tillworks.operators.rules import QualityGateError
from tillworks.operators.suites import build_report_rules
from tillworks.plans import agents, daily_batch, dashboards, operations, reporting
from tillworks.plans.adhoc import run_sql
from tillworks.plans.catalog import REPORT
from tillworks.plans.market_batch import run_market_batch
from tillworks.plans.reporting import DAILY_REPORT
from tillworks.sources.warehouse import MissingTableError, Warehouse

RUN_TIME = datetime(2025, 1, 1, 6)
VALID_ORDER = (1, "c", None, "completed", 10)


def test_daily_batch_completes_all_steps_on_valid_data(spark, tmp_path, warehouse):
    source = write_source(
        tmp_path / "source",
        raw_orders=[VALID_ORDER, (None,)],
        raw_market_orders=[("a",)] * 3,
    )
    steps_df = daily_batch.run_daily_batch(spark, source, warehouse, RUN_TIME)
    observed = collect_as_map(steps_df, "step_name", "observed")
    assert collect_rows(steps_df, "status") == {("success",): 8}
    assert (observed["source_count"], observed["build"]) == (2, 1)
    assert (observed["log_completion"], observed["report"]) == (4, 3)
    store = Warehouse(spark, warehouse)
    assert store.read(daily_batch.COMPLETIONS).collect() == [(RUN_TIME, 4, 4)]


def test_failed_run_resumes_without_rebuilding(spark, tmp_path, warehouse, crash_on):
    source = write_source(tmp_path / "source", raw_orders=[VALID_ORDER, (2,), (2,)])
    store = Warehouse(spark, warehouse)
    with pytest.raises(QualityGateError, match="order_id_unique"):
        daily_batch.run_daily_batch(spark, source, warehouse, RUN_TIME)
    assert not store.exists(daily_batch.COMPLETIONS) and not store.exists(DAILY_REPORT)
    initial_report_dir = store.latest_folder(REPORT)

    with crash_on("fct_orders"):
        daily_batch.resume_daily_batch(spark, source, warehouse, quarantine=True)
    with crash_on(daily_batch.FINISHED_STEPS):
        daily_batch.resume_daily_batch(spark, source, warehouse, quarantine=True)
    daily_batch.resume_daily_batch(spark, source, warehouse)
    assert store.latest_folder(REPORT) == initial_report_dir
    assert collect_rows(store.read("fct_orders"), "order_id") == {(1,): 1}
    assert collect_rows(store.read(daily_batch.QUARANTINED_ORDERS), "order_id") == {
        (2,): 2
    }
    assert (
        store.read(daily_batch.COMPLETIONS).count()
        == store.read(DAILY_REPORT).count()
        == 1
    )

    paths_before = set(Path(warehouse).rglob("*"))
    daily_batch.resume_daily_batch(spark, source, warehouse, quarantine=True)
    assert set(Path(warehouse).rglob("*")) == paths_before


def test_quality_gate_failure_preserves_last_valid_report(spark, tmp_path, warehouse):
    def run_batch():
        return run_market_batch(
            spark, landing_dir, warehouse, rules=build_report_rules(rows=(1, 9))
        )

    order = "o1,c1,delivered,2025-01-02 10:00:00,,,,"
    landing_dir = write_landing_file(
        tmp_path / "in", "raw_market_orders", "1.csv", order
    )
    write_landing_file(
        tmp_path / "in", "raw_market_order_items", "1.csv", "o1,1,p,s,,90,10"
    )
    write_landing_file(
        tmp_path / "in", "raw_market_sellers", "1.csv", "made-up broken record"
    )
    assert run_batch().first() == (
        2,
        1,
        2,
        1,
        100,
        datetime(2025, 1, 2, 10),
        13,
        0,
        "success",
        True,
    )

    write_landing_file(tmp_path / "in", "raw_market_orders", "2.csv", "o2,,lost,,,,,")
    with pytest.raises(QualityGateError):
        run_batch()
    store = Warehouse(spark, warehouse)
    assert store.read("raw_market_orders").count() == 2
    assert collect_rows(store.read(REPORT), "order_id") == {("o1",): 1}
    assert store.read(DAILY_REPORT).count() == 1
    assert collect_rows(store.read("run_log"), "pipeline_name", "status") == {
        ("market_ingestion", "success"): 2,
        ("market_build", "success"): 1,
        ("market_build", "failed"): 1,
    }


def test_report_is_unavailable_until_quality_gate_passes(
    spark, sources, tmp_path, warehouse
):
    source = sources["empty"]
    landing_dir = write_landing_file(
        tmp_path / "in", "raw_market_orders", "1.csv", "o1,c1,delivered,,,,,"
    )
    write_landing_file(
        tmp_path / "in", "raw_market_order_items", "1.csv", "o1,1,p,s,,900000,10"
    )
    with pytest.raises(QualityGateError):
        run_market_batch(spark, landing_dir, warehouse, source)
    for downstream_job in (dashboards.business_kpis, reporting.daily_report):
        with pytest.raises(MissingTableError, match="quality gate"):
            downstream_job(spark, source, warehouse)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(spark, source, f"SELECT * FROM {REPORT}", warehouse=warehouse)
    findings_df = agents.run_monitor(spark, source, warehouse)
    assert findings_df.filter("check_kind = 'overall'").first().light == "red"
    assert (
        operations.health_console(spark, source, warehouse).first().verdict == "Warning"
    )
