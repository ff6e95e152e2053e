import pytest

from tests.support import (
    assert_matches_sql,
    collect_as_map,
    configured,
    write_landing_file,
    collect_rows,
    write_source,
)
from tillworks.operators.merges import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TRANSLATION,
)
from tillworks.plans import incremental, ingestion, models
from tillworks.plans.catalog import REPORT, Catalog
from tillworks.sources.warehouse import Warehouse
from tillworks.statements import build_query


@pytest.fixture
def source(tmp_path):
    """Write eight orders with a distinct buyer each, except that orders 6 and 7 share a buyer."""
    order_indices = range(8)
    return write_source(
        tmp_path / "source",
        raw_market_orders=[
            (f"o{n}", f"c{n}", "shipped", f"{2020 + n // 2}-05-01 10:00:00")
            for n in order_indices
        ],
        raw_market_customers=[(f"c{n}", f"u{min(n, 6)}") for n in order_indices],
        raw_market_order_items=[
            (f"o{n}", 1, f"p{n}", "s", None, 10, 1) for n in order_indices
        ],
        raw_market_products=[(f"p{n}", f"kind{n}") for n in order_indices if n != 3],
    )


def recompute_report(spark, source, warehouse):
    return collect_rows(Catalog(spark, source, warehouse).derive(REPORT))


def test_upsert_replaces_all_order_versions_with_latest_record(
    spark, tmp_path, warehouse
):
    stored_orders = [
        ("a", "c", "created"),
        ("a", "c", "approved"),
        ("b",),
        ("b",),
        (None, "c"),
    ]
    source = write_source(tmp_path / "source", raw_market_orders=stored_orders)
    landing = write_landing_file(
        tmp_path / "in", ORDERS, "1.csv", "a,c,invoiced,,,,,", "n,,,,,,,", "a,c,x,,,,,"
    )
    write_landing_file(
        tmp_path / "in",
        ORDERS,
        "2.csv",
        "a,c,shipped,,,,,",
        "a,,delivered,,,,,",
        ",k,,,,,,",
    )
    write_landing_file(
        tmp_path / "in", ORDERS, "3.csv", "a,c,canceled,,,,,", "made-up broken record"
    )
    columns = ("order_id", "customer_id", "order_status")
    merged = incremental.merge_orders(spark, landing, warehouse, source)
    assert collect_rows(merged, *columns, "change_kind") == {
        ("a", None, "delivered", "updated"): 1,
        ("n", None, None, "inserted"): 1,
        ("b", None, None, "kept"): 2,
        (None, "c", None, "kept"): 1,
    }
    audit = Warehouse(spark, warehouse).read(ingestion.AUDIT)
    assert collect_as_map(audit, "file_name", "status")["3.csv"] == "failed"
    assert Warehouse(spark, warehouse).read(ingestion.QUARANTINED_FILES).count() == 3
    incremental.merge_orders(spark, landing, warehouse, source)
    stored_orders = Warehouse(spark, warehouse, source).read(ORDERS)
    assert collect_rows(stored_orders, *columns) == collect_rows(merged, *columns)


def test_results_are_unchanged_with_auto_broadcast_disabled(spark, sources):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for job in (
            incremental.market_orders_upsert,
            incremental.rpt_incremental_refresh,
        ):
            merged = job(spark, sources["sample"])
            assert_matches_sql(merged, sources["sample"], build_query(job.__name__))


def test_refresh_applies_rows_ingested_by_another_job(
    spark, source, tmp_path, warehouse
):
    models.rpt_market_orders(spark, source, warehouse)
    landing = write_landing_file(
        tmp_path / "in", ORDERS, "1.csv", "new,c0,created,2025-01-02 00:00:00,,,,"
    )
    ingestion.ingest_new_files(spark, landing, warehouse, source)
    report = incremental.refresh_report(spark, landing, warehouse, source)
    assert report.count() == 9 and collect_rows(report) == recompute_report(
        spark, source, warehouse
    )


def test_refresh_writes_only_affected_rows_and_survives_rebuild(
    spark, source, tmp_path, warehouse
):
    store = Warehouse(spark, warehouse)
    models.build_models(spark, source, warehouse)
    landing = write_landing_file(
        tmp_path / "in", ORDERS, "1.csv", "new,c0,,,,,,", "third,c7,,,,,,"
    )
    refreshed_rows = collect_rows(
        incremental.refresh_report(spark, landing, warehouse, source)
    )
    written_df = spark.read.parquet(store.latest_folder(REPORT))
    assert set(collect_as_map(written_df, "order_id", "total_items")) == {
        "new",
        "o0",
        "third",
        "o6",
        "o7",
    }
    assert store.read("fct_market_orders").count() == 8
    assert (
        collect_rows(models.rpt_market_orders(spark, source, warehouse))
        == refreshed_rows
    )
    assert (
        models.fct_market_orders(spark, source, warehouse).count()
        == refreshed_rows.total()
        == 10
    )


def test_refresh_preserves_segment_thresholds_and_compacts_periodically(
    spark, source, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AFTER_WRITES", 3)
    models.dim_market_customers(spark, source, warehouse, repeat_from=3, loyal_from=4)
    observed_states = []
    for n in range(3):
        landing = write_landing_file(
            tmp_path / "in", ORDERS, f"{n}.csv", f"new{n},c0,,,,,,", f"o1,c1,v{n},,,,,"
        )
        report = incremental.refresh_report(spark, landing, warehouse, source)
        assert collect_as_map(report, "order_id", "order_status")["o1"] == f"v{n}"
        segment = collect_as_map(report, "order_id", "customer_segment")["o0"]
        observed_states.append(
            (segment, Warehouse(spark, warehouse).writes_since_overwrite(REPORT))
        )
    assert observed_states == [("One Time", 1), ("Repeat", 2), ("Loyal", 0)]


def test_late_arriving_rows_from_each_feed_update_existing_orders(
    spark, source, tmp_path, warehouse
):
    landing = write_landing_file(
        tmp_path / "in", ORDERS, "1.csv", "new,c0,created,2025-01-02 00:00:00,,,,"
    )
    write_landing_file(tmp_path / "in", ITEMS, "1.csv", "o1,2,p0,s,,90,0")
    write_landing_file(tmp_path / "in", PAYMENTS, "1.csv", "o2,1,voucher,1,11")
    write_landing_file(tmp_path / "in", PRODUCTS, "1.csv", "p3,found,,,,,,,")
    write_landing_file(tmp_path / "in", TRANSLATION, "1.csv", "kind4,english")
    write_landing_file(tmp_path / "in", CUSTOMERS, "1.csv", "c6,u5,,,")
    report = incremental.refresh_report(spark, landing, warehouse, source)
    segments = collect_as_map(report, "order_id", "customer_segment")
    categories = collect_as_map(report, "order_id", "primary_category")
    assert [segments[o] for o in ("o0", "o5", "o6", "o7")] == ["Repeat"] * 3 + [
        "One Time"
    ]
    assert [categories[o] for o in ("o1", "o3", "o4")] == ["kind0", "found", "english"]
    assert collect_rows(report) == recompute_report(spark, source, warehouse)
    rerun_report = incremental.refresh_report(spark, landing, warehouse, source)
    assert sorted(rerun_report.inputFiles()) == sorted(report.inputFiles())


@pytest.mark.parametrize("failing_table", [PAYMENTS, REPORT])
def test_interrupted_refresh_resumes_on_next_run(
    spark, source, tmp_path, warehouse, crash_on, failing_table
):
    (tmp_path / "in").mkdir()
    landing = str(tmp_path / "in")
    rows_before = collect_rows(
        incremental.refresh_report(spark, landing, warehouse, source)
    )
    write_landing_file(tmp_path / "in", ITEMS, "1.csv", "o1,2,p0,s,,90,0")
    write_landing_file(tmp_path / "in", PAYMENTS, "1.csv", "o1,1,voucher,1,11")
    with crash_on(failing_table):
        incremental.refresh_report(spark, landing, warehouse, source)
    assert collect_rows(Warehouse(spark, warehouse).read(REPORT)) == rows_before
    write_landing_file(tmp_path / "in", ITEMS, "2.csv", "o2,2,p0,s,,5,0")
    report = incremental.refresh_report(spark, landing, warehouse, source)
    order_values = collect_as_map(report, "order_id", "total_order_value")
    assert (order_values["o1"], order_values["o2"]) == (101, 16)
    assert collect_rows(report) == recompute_report(spark, source, warehouse)
