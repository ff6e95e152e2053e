from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_matches_sql, collect_as_map, collect_rows, write_source
from tillworks.plans import models
from tillworks.plans.catalog import MODELS, REPORT, Catalog
from tillworks.sources.warehouse import Warehouse
from tillworks.statements import build_query


def test_completion_flag_uses_raw_status(spark, tmp_path):
    raw_orders = [
        (1, "c", "2024-01-01 23:59:59", " Completed ", "1.005"),
        (2, "c", None, "completed", "-1.005"),
        (3, None, None, None, None),
        (None, "c", None, "completed", "5"),
    ]
    assert set(
        collect_rows(
            Catalog(spark, write_source(tmp_path, raw_orders=raw_orders))["stg_orders"]
        )
    ) == {
        (1, "c", date(2024, 1, 1), "completed", Decimal("1.01"), False),
        (2, "c", None, "completed", Decimal("-1.01"), True),
        (3, None, None, None, None, False),
    }


def test_fct_orders_keeps_unmatched_orders_and_fans_out_on_duplicate_customers(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        raw_orders=[(1, "twice"), (2, "TWICE"), (3, "nameless"), (4, None)],
        raw_customers=2 * [("twice", "A", "B")] + [("nameless", "A"), (None, "N", "N")],
    )
    assert collect_rows(
        Catalog(spark, source)["fct_orders"], "order_id", "customer_name"
    ) == {
        (1, "A B"): 2,
        (2, None): 1,
        (3, None): 1,
        (4, None): 1,
    }


def test_item_and_payment_joins_do_not_fan_out(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_market_orders=[("full",), ("bare",)],
        raw_market_order_items=[
            ("full", 3, "second", "s", None, 40, 5),
            ("full", 2, "first", "s", None, 40, None),
            ("full", 1, "second", "s", None, None, 15),
        ],
        raw_market_products=[("first", "lar"), ("first", "lar"), ("second", "other")],
        raw_market_category_translation=[("lar", "house"), ("lar", "home")],
        raw_market_order_payments=[
            ("full", 2, "boleto", 1, 50),
            ("full", 1, " Voucher", 1, 50),
        ],
    )
    columns = (
        "total_items",
        "total_order_value",
        "freight_pct_of_order",
        "primary_category",
        "primary_payment_type",
        "total_payment_value",
    )
    assert collect_rows(Catalog(spark, source)[REPORT], *columns) == {
        (3, 100, 20, "home", "voucher", 100): 1,
        (0, 0, None, None, None, None): 1,
    }


def test_speed_tiers_use_calendar_days_and_configurable_thresholds(spark, tmp_path):
    orders = [
        (
            days,
            None,
            None,
            "2024-01-02 23:00:00",
            None,
            None,
            f"2024-01-{2 + days:02} 01:00:00",
        )
        for days in (-1, 7, 8, 14, 15)
    ]
    source = write_source(tmp_path, raw_market_orders=[*orders, ("never",)])

    def get_tiers(**thresholds):
        report = models.rpt_market_orders(spark, source, **thresholds)
        return collect_as_map(report, "days_to_deliver", "delivery_speed_tier")

    default_tiers = {
        -1: "Fast",
        7: "Fast",
        8: "Normal",
        14: "Normal",
        15: "Slow",
        None: "Not Delivered",
    }
    assert get_tiers() == default_tiers
    assert get_tiers(fast_days=8, normal_days=15) == default_tiers | {
        8: "Fast",
        15: "Normal",
    }


def test_segments_use_distinct_order_counts_and_configurable_thresholds(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        raw_market_customers=[(f"c{n}", f"u{n}") for n in range(4)],
        raw_market_orders=2
        * [(f"o{n}{i}", f"c{n}") for n in range(4) for i in range(n)],
    )

    def get_segments(**thresholds):
        buyers = models.dim_market_customers(spark, source, **thresholds)
        return collect_as_map(buyers, "order_count", "customer_segment")

    default_segments = {0: None, 1: "One Time", 2: "Repeat", 3: "Loyal"}
    assert get_segments() == default_segments
    assert get_segments(repeat_from=3, loyal_from=9) == default_segments | {
        2: "One Time",
        3: "Repeat",
    }


@pytest.mark.parametrize("name", MODELS)
def test_full_build_matches_reference_sql(spark, built, name):
    source, warehouse = built("awkward")
    assert_matches_sql(
        Warehouse(spark, warehouse).read(name), source, build_query(name)
    )


def test_rebuild_is_atomic_and_logged(spark, tmp_path, warehouse):
    store = Warehouse(spark, warehouse)
    source = write_source(tmp_path / "1", raw_orders=[(1,)])
    models.build_models(spark, source, warehouse)

    corrupt_source = write_source(tmp_path / "2", raw_orders=[(2,)])
    # Simulate a corrupt Parquet file.
    Path(corrupt_source, "raw_market_sellers.parquet").write_text("not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        models.build_models(spark, corrupt_source, warehouse)
    assert collect_rows(store.read("stg_orders"), "order_id") == {(1,): 1}

    models.build_models(
        spark, write_source(tmp_path / "3", raw_orders=[(3,)]), warehouse
    )
    assert collect_rows(store.read("fct_orders"), "order_id") == {(3,): 1}
    runs = collect_rows(store.read("run_log"), "status", "rows_processed")
    assert runs == {("success", 2): 2, ("failed", 0): 1}
