"""Tests that long-running jobs avoid unnecessary shuffles and writes."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    collect_as_map,
    configured,
    write_landing_file,
    get_physical_plan,
    collect_rows,
    write_source,
)
from tests.test_scale import LARGE_SCALE_CONF, make_skewed_df, max_partition_fraction
from tillworks.operators.joins import lookup_join, lookup_join_for_buckets
from tillworks.plans import agents, daily_batch, market_batch, models
from tillworks.plans.catalog import BUYERS, MODELS, REPORT, Catalog
from tillworks.sources import storage
from tillworks.sources.landing import list_landing_folder, read_files
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(
        tmp_path / "source",
        raw_orders=[(n, "c", None, "pending", 5) for n in (1, 2, 2)],
        raw_market_orders=[(f"o{n}", f"c{n}", "delivered") for n in range(30)],
        raw_market_customers=[(f"c{n}", f"u{n // 2}") for n in range(30)],
        raw_market_order_items=[(f"o{n}", 1, "p", "s", None, 40, 5) for n in range(30)],
        raw_market_order_payments=[(f"o{n}", 1, "boleto", 1, n) for n in range(30)],
        raw_market_products=[("p", "toys")],
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    truncation_conf_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with configured(spark, dict.fromkeys(truncation_conf_keys, "1000")):
        yield plans


def report_shuffle_keys(plans: list[str]) -> set[str]:
    """Return the shuffle keys in the plan that builds the wide order table from the stored models."""
    (plan,) = (plan for plan in plans if "AS delivery_status" in plan)
    return set(re.findall(r"hashpartitioning\((?:xxhash64\()?(?:_their_)?(\w+)#", plan))


def test_agents_share_a_single_customers_scan(spark, source, written_plans):
    assert all(
        collect_as_map(
            agents.run_agents(spark, source), "agent_name", "completed"
        ).values()
    )
    scans = Counter(re.findall(r"/(raw_\w+)\.parquet", "".join(written_plans)))
    assert scans["raw_market_customers"] == scans["raw_market_order_items"] == 1


def test_shared_models_remain_readable_after_context_exit(spark, source):
    catalog = Catalog(spark, source)
    with agents.materialise_shared_models(catalog) as report:
        assert "Exchange" not in get_physical_plan(catalog[BUYERS])
        materialised_rows = collect_rows(report), collect_rows(catalog[BUYERS])
    assert (
        collect_rows(catalog[REPORT]),
        collect_rows(catalog[BUYERS]),
    ) == materialised_rows


def test_shared_model_failure_only_fails_dependent_agents(
    spark, source, tmp_path, warehouse
):
    # Simulate a corrupt Parquet file.
    (tmp_path / "source" / "raw_market_products.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(agents.AgentError):
        agents.run_agents(spark, source, warehouse)
    outcomes = collect_as_map(
        Warehouse(spark, warehouse).read("agent_outcomes"), "agent_name", "completed"
    )
    assert outcomes == {"monitor": True, "quality": False, "insights": True}


def test_build_joins_payments_without_shuffle(spark, source, warehouse, written_plans):
    tables_before = spark.catalog.listTables()
    models.build_models(spark, source, warehouse)
    assert report_shuffle_keys(written_plans) == {"customer_id", "customer_unique_id"}
    report = Warehouse(spark, warehouse).read(REPORT)
    assert collect_as_map(report, "order_id", "total_payment_value") == {
        f"o{n}": n for n in range(30)
    }
    files = [
        file for name in MODELS for file in Path(warehouse, name).rglob("*.parquet")
    ]
    assert {file.suffixes[-2] for file in files} == {".zstd"}
    assert spark.catalog.listTables() == tables_before


def test_skewed_key_is_split_before_and_after_bucketed_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "CROWDED_BUCKET_BYTES", 4096)
    store = Warehouse(spark, f"{tmp_path}/50% full")
    skewed_df = make_skewed_df(spark, "1").selectExpr("string(key) AS key", "payload")
    lookup_df = (
        spark.range(60_000).selectExpr("string(id DIV 2) AS key").groupBy("key").count()
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join_for_buckets(skewed_df, lookup_df, "key")
        assert max_partition_fraction(joined_df) < 0.05
        skewed_table = store.draft_buckets("crowded", joined_df, "key")
        uniform_table = store.draft_buckets("even", lookup_df, "key")
        assert uniform_table.in_buckets and not skewed_table.in_buckets
        assert collect_rows(skewed_table.rows) == collect_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert len(skewed_table.rows.inputFiles()) < 2 * 64
        assert len(list(Path(uniform_table.folder).glob("*.parquet"))) == 64
        assert (
            max_partition_fraction(
                lookup_join(
                    skewed_table.rows, uniform_table.rows.toDF("key", "again"), "key"
                )
            )
            < 0.2
        )


def test_build_with_skewed_order_id_falls_back_to_shuffle_join(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(storage, "CROWDED_BUCKET_BYTES", 0)
    source = write_source(tmp_path, raw_market_orders=[("hot", n) for n in range(50)])
    staged_models = models.stage_models(Warehouse(spark, source=source), MODELS)
    assert "order_id" in report_shuffle_keys(written_plans)
    assert staged_models[REPORT].rows.count() == 50


def test_recovery_splits_fact_table_without_shuffle(spark, source, written_plans):
    outcome = daily_batch.daily_batch_resume(spark, source).first()
    assert (
        outcome.quarantined_rows,
        outcome.kept_rows,
        outcome.report_total_orders,
    ) == (2, 1, 30)
    valid_plan, quarantine_plan = (
        plan for plan in written_plans if "_repeated_" in plan and "Join" in plan
    )
    assert "hashpartitioning" not in valid_plan + quarantine_plan
    assert "order_id" not in report_shuffle_keys(written_plans)


def test_market_batch_joins_payments_without_shuffle(
    spark, source, tmp_path, written_plans
):
    landing = write_landing_file(
        tmp_path / "landing", "raw_market_orders", "1.csv", "o1,c2,delivered,,,,,"
    )
    outcome = market_batch.run_market_batch(
        spark, landing, source=source, raise_on_failure=False
    )
    assert collect_rows(outcome, "rows_loaded", "report_rows", "delivered_revenue") == {
        (1, 31, 1395): 1
    }
    assert "order_id" not in report_shuffle_keys(written_plans)


def test_scratch_copy_of_landing_files_uses_zstd(spark, tmp_path):
    landing = write_landing_file(tmp_path, "raw_market_sellers", "1.csv", "a,,,")
    with storage.ScratchSpace(spark) as scratch:
        lines = read_files(list(list_landing_folder(spark, landing)), scratch)
        (scratch_file,) = (file for file in lines.inputFiles() if "/feed=" in file)
    assert scratch_file.endswith(".zstd.parquet")
