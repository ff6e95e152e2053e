"""Edge-case tests that compare job output with hand-calculated results on a small dataset."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_as_map, make_landing_lines, collect_rows, write_source
from tillworks.operators import learning, opportunities
from tillworks.operators.frames import unsaved
from tillworks.plans import analysis, archive, dashboards, models, operations, quality
from tillworks.streaming import orders as streams

JAN_23 = date(2023, 1, 1)
JAN_24 = date(2024, 1, 1)
FEB_24 = date(2024, 2, 1)


def midnight_timestamps(*days: str) -> list[str]:
    return [f"{day} 00:00:00" for day in days]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> tuple[str, str]:
    """Build the models from a small dataset and return the source and warehouse paths.

    Buyer u has orders a (value 100) and b (150), v has c (-5), and w has d (no items).
    """
    base_dir = tmp_path_factory.mktemp("by-hand")
    order_a_times = midnight_timestamps(
        "2023-01-02", "2023-01-03", "2023-01-05", "2023-01-09", "2023-01-09"
    )
    order_b_times = midnight_timestamps(
        "2024-01-01", "2024-01-05", "2024-01-04", "2024-01-16", "2024-01-15"
    )
    source = write_source(
        base_dir / "source",
        raw_market_orders=[
            ("a", "c1", "delivered", *order_a_times),
            ("b", "c2", " Delivered", *order_b_times),
            ("c", "c3", "lost", "2024-02-04 10:59:59"),
            ("d", "c4", "canceled", "2024-02-04 10:00:00"),
            (None, None, "created", "2024-02-04 10:30:00"),
        ],
        raw_market_customers=[
            (f"c{n}", buyer, None, None, state)
            for n, buyer, state in (
                (1, "u", "AA"),
                (2, "u", "BB"),
                (3, "v", "AA"),
                (4, "w", "AA"),
            )
        ],
        raw_market_order_items=[
            ("a", 1, "p", "s", order_a_times[2], 40, 10),
            ("a", 2, "q", "s", order_a_times[3], 40, 10),
            ("b", 1, "p", "s", order_b_times[0], 100, 0),
            ("b", 2, "q", "t", order_b_times[3], 50, None),
            ("c", 1, "p", "s", None, -8, 3),
            ("gone", 1, "p", None, None, 1, 1),
        ],
        raw_market_order_payments=[
            ("a", 1, "credit_card", 3, "99.99"),
            ("b", 1, "not_defined", 1, "150.02"),
            ("c", 1, "credit_card", 2, "-5.02"),
            ("gone", 1, "boleto", 1, 2),
        ],
        raw_market_products=[("p", "toys")],
        raw_market_sellers=[
            *[("s", "01", " Rio ", "zz")] * 2,
            ("s", "02", "B", " yy"),
            (None,),
        ],
        run_log=[
            (run_id, "job", "2030-01-01 10:00:59", "success") for run_id in ("r1", "r2")
        ],
        agent_activity_log=[
            (log_id, "monitor", "2024-01-01 10:00:59", "ok", "") for log_id in "xy"
        ],
        landing_lines=make_landing_lines("raw_market_sellers", "1.csv", "n,,,", "m,,,"),
    )
    models.build_models(
        spark, source, str(base_dir / "warehouse"), datetime(2025, 1, 1)
    )
    return source, str(base_dir / "warehouse")


EXPECTED = {
    dashboards.delivery_tiers: [("Not Delivered", 2), ("Fast", 1), ("Slow", 1)],
    dashboards.payment_share: [
        ("credit_card", "Credit Card", 2, 95, 67),
        ("not_defined", "Other", 1, 150, 33),
    ],
    analysis.fastest_states: [("AA", 1, 7), ("BB", 1, 15)],
    analysis.value_by_delivery_speed: [("Fast", 1, 100), ("Slow", 1, 150)],
    analysis.busiest_weekdays: [(0, 2), (1, 2)],
    analysis.payment_revenue: [
        ("not_defined", 1, 150),
        ("credit_card", 2, 95),
        (None, 1, 0),
    ],
    analysis.repeat_revenue_share: [
        ("returning", 2, 250, 102),
        ("one_time", 2, -5, -2),
    ],
    analysis.cohort_retention: [
        (JAN_23, 0, 1, 1, 100),
        (JAN_23, 12, 1, 1, 100),
        (FEB_24, 0, 2, 2, 100),
    ],
    analysis.category_growth: [
        ("toys", JAN_23, 1, 100, 1, None, None),
        ("toys", JAN_24, 1, 150, 1, 100, 50),
        ("toys", FEB_24, 1, -5, 1, None, None),
    ],
    analysis.payment_method_trend: [
        (JAN_23, "credit_card", 1, 100, 100, 3),
        (JAN_24, "not_defined", 1, 150, 100, 1),
        (FEB_24, "credit_card", 1, -5, 50, 2),
        (FEB_24, None, 1, 0, 50, None),
    ],
    analysis.seller_delivery_scorecard: [
        ("s", "YY", 4, 195, 3, 2, 1, 11),
        ("t", None, 1, 50, 1, 1, 1, 15),
    ],
    analysis.delivery_stage_times: [
        ("YY", "AA", 1, 0, 0, 1, 24, 48, 96),
        ("YY", "BB", 1, 1, 1, 0, None, None, None),
        (None, "BB", 1, 0, 1, 0, None, None, None),
    ],
    analysis.cross_sell_pairs: [("p", "q", 2, 3, 2, 1)],
    models.stg_market_sellers: [
        *[("s", "01", "rio", "ZZ")] * 2,
        ("s", "02", "b", "YY"),
    ],
    models.dim_market_sellers: [("s", "02", "b", "YY")],
    operations.production_row_total: [(4 + 3 + 1 + 1 + 4,)],
    operations.data_freshness: [(datetime(2024, 2, 4, 10, 59, 59),)],
    quality.delivery_day_stats: [(11, 15)],
    quality.payment_reconciliation: [
        ("b", 150, Decimal("150.02"), Decimal("0.02"), "overpaid"),
        ("c", -5, Decimal("-5.02"), Decimal("-0.02"), "underpaid"),
        ("d", 0, None, None, "unpaid"),
        ("gone", None, 2, None, "no_order"),
    ],
    quality.quality_by_month: [
        (JAN_23, 1, 0, 0, 0, 0, 0, 0, 0),
        (JAN_24, 1, 0, 0, 0, 0, 0, 0, 0),
        (FEB_24, 2, 0, 0, 1, 1, 1, 0, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, small, job):
    assert collect_rows(job(spark, *small)) == Counter(EXPECTED[job])


def test_negative_price_is_flagged_as_non_positive_and_freight_anomaly(spark, small):
    assert set(
        collect_rows(quality.non_positive_orders(spark, *small), "order_id")
    ) == {("c",), ("d",)}
    assert collect_rows(quality.freight_anomalies(spark, *small), "order_id") == {
        ("c",): 1
    }


def test_logs_break_ties_by_descending_id_and_truncate_to_minutes(spark, small):
    runs_df = operations.run_history(spark, *small, limit=2)
    assert collect_as_map(runs_df, "place", "run_id") == {1: "r2", 2: "r1"}
    assert collect_rows(runs_df, "run_date") == {("2030-01-01 10:00",): 2}
    activity_df = operations.recent_activity(spark, *small, limit=1)
    assert collect_rows(activity_df, "place", "run_time") == {
        (1, "2024-01-01 10:00"): 1
    }


def test_value_distribution_key_and_referential_integrity_audits(spark, small):
    distribution_df = quality.value_distribution(spark, *small).filter(
        "column_name = 'order_status'"
    )
    assert collect_as_map(distribution_df, "column_value", "orders") == {
        "delivered": 2,
        "lost": 1,
        "canceled": 1,
    }
    assert ("raw_market_sellers", 4, 1, 1, 1, 1, 3) in collect_rows(
        quality.raw_key_audit(spark, *small)
    )
    assert collect_rows(quality.referential_integrity(spark, *small)).keys() >= {
        ("raw_market_order_items", "order_id", 6, 0, 1, 1),
        ("raw_market_order_items", "product_id", 6, 0, 2, 1),
        ("raw_market_order_items", "seller_id", 6, 1, 1, 1),
    }


def test_rerun_duplicates_landed_rows_and_overwrite_replaces_existing_rows(
    spark, small
):
    assert ("raw_market_sellers", 4, 6, 8, 2) in collect_rows(
        archive.ingestion_rerun(spark, small[0])
    )


def test_hourly_monitor_counts_each_defect_type(spark, small):
    window_start = datetime(2024, 2, 4, 10)
    latest_event_time = datetime(2024, 2, 4, 10, 59, 59)
    assert (window_start, 3, 1, 1, 1, latest_event_time) in collect_rows(
        streams.stream_hourly_monitor(spark, small[0])
    )


def test_revenue_drivers_compare_against_previous_calendar_month(spark, small):
    drivers_df = analysis.revenue_change_drivers(spark, *small).filter(
        "dimension = 'primary_category'"
    )
    assert set(collect_rows(drivers_df.drop("dimension"))) == {
        (JAN_23, "toys", 1, 1, 0, 100, 0, 100, 0),
        (JAN_24, "toys", 1, 1, 0, 150, 0, 150, 0),
        (FEB_24, "toys", 1, 1, 1, -5, 150, 0, -155),
        (FEB_24, None, 2, 1, 0, 0, 0, 0, 0),
    }


def test_oversized_basket_is_counted_without_generating_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "'huge' AS order_id", "string(id) AS product_id"
    )
    items_df = large_basket_df.union(spark.sql("VALUES ('small', '1'), ('small', '2')"))
    pairs_df = opportunities.find_cross_sell_pairs(items_df, items_df, unsaved)
    assert pairs_df.collect() == [("1", "2", 2, 2, 2, 1)]


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    values_sql = "(true, .5000002D), (false, .5000001D), (true, .9D), (false, .9D)"
    scored_df = spark.sql(f"VALUES {values_sql} t(label, score)")
    assert learning.area_under_roc(scored_df, "label", "score").first() == (4, 2.5 / 4)
