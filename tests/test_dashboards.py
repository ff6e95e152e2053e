from tests.support import collect_as_map, collect_rows, write_source
from tillworks.operators import business, daily_report, insights
from tillworks.operators.business import Slice
from tillworks.plans import dashboards
from tillworks.sources.warehouse import Warehouse


def collect_first_column(df):
    return [row[0] for row in df.collect()]


def test_kpis_use_delivered_revenue_and_order_based_retention(report_of):
    report_df = report_of(
        {"total_order_value": 10.01, "days_to_deliver": 2, "customer_segment": "Loyal"},
        {"total_order_value": 10.00, "days_to_deliver": None, "customer_segment": None},
        {"total_order_value": 500, "is_delivered": False},
    )
    order_count, revenue, *other_kpis = business.compute_business_kpis(
        report_df
    ).first()
    assert (order_count, str(revenue), other_kpis) == (
        3,
        "20.01",
        [10.01, 2.0, 66.7, 33.3],
    )
    assert str(business.compute_revenue_trend(report_df).first().revenue) == "520.01"


def test_segment_aggregations_differ_in_null_handling_and_sort_order(report_of):
    report_df = report_of(
        {"total_order_value": 1},
        {"total_order_value": 1},
        {"customer_segment": "Loyal", "total_order_value": 5},
        {"customer_segment": None, "total_order_value": 9},
    )
    segment_revenue_df = insights.compute_insight(
        report_df, insights.INSIGHTS["segment_revenue"]
    )
    assert collect_first_column(business.compute_segment_breakdown(report_df)) == [
        "One Time",
        "Loyal",
    ]
    assert collect_first_column(
        daily_report.compute_section_counts(report_df, "segment")
    ) == ["One Time", "Loyal", None]
    assert collect_first_column(segment_revenue_df) == [None, "Loyal", "One Time"]


def test_top_n_rankings_break_ties_by_ascending_key(report_of):
    keys = ("b", "Z", None, "a")
    report_df = report_of(
        *({"customer_state": key, "primary_category": key} for key in keys)
    )
    assert collect_first_column(
        business.rank_states_by_revenue(report_df, limit=2)
    ) == ["Z", "a"]
    assert collect_first_column(
        business.rank_categories_by_revenue(report_df, limit=2)
    ) == ["Z", "a"]
    assert (
        collect_as_map(insights.slowest_states(report_df), "customer_state", "place")[
            None
        ]
        == 4
    )


def test_months_and_weekdays_are_sorted_in_calendar_order(report_of):
    report_df = report_of(
        {"order_month_num": 10, "order_day_of_week": 6},
        {"order_month_num": 9, "order_day_of_week": 6},
        {"order_year": 2023, "order_month_num": 12, "order_day_of_week": 0},
    )
    labels_df = business.compute_revenue_trend(report_df).select("month_label")
    assert collect_first_column(labels_df) == ["2023-12", "2024-09", "2024-10"]
    assert collect_first_column(business.count_orders_by_weekday(report_df)) == [0, 6]


def test_slice_filters_are_safe_from_sql_injection(report_of):
    report_df = report_of(
        {"primary_category": "kids' toys"}, {"primary_category": None}, {}
    )
    assert (
        business.filter_by_slice(
            report_df, Slice(primary_category="kids' toys")
        ).count()
        == 1
    )
    assert (
        business.filter_by_slice(
            report_df, Slice(primary_category="x' OR '1'='1")
        ).count()
        == 0
    )
    assert business.filter_by_slice(report_df, Slice()).count() == 3


def test_empty_slice_returns_only_kpi_row(report_of):
    overview_df = business.business_overview(report_of({}), Slice(order_year=1999))
    assert overview_df.collect() == [
        ("kpis", "all", 1, 0, None, None, None, None, None)
    ]


def test_cube_cell_matches_filtered_overview(spark, built):
    cube_df = dashboards.overview_filter_cube(spark, *built("sample"))
    cell_df = cube_df.filter(
        "order_year = 2024 AND customer_state = 'KV' "
        "AND customer_segment IS NULL AND primary_category IS NULL"
    )
    overview_df = dashboards.filtered_overview(
        spark, *built("sample"), period="2024", state="KV"
    )
    assert cell_df.first()[4:] == overview_df.filter("panel = 'kpis'").first()[3:]


def test_shop_dashboard_counts_padded_status_but_excludes_its_revenue(
    spark, tmp_path, warehouse
):
    orders = [
        (1, "c", None, "completed", 5),
        (2, "c", None, " Completed", 7),
        (3, "c"),
        (None,),
    ]
    source = write_source(tmp_path / "source", raw_orders=orders)
    kpis = dashboards.shop_dashboard(spark, source, warehouse).first()
    assert (kpis.raw_order_count, kpis.completed_orders) == (4, 2)
    assert (kpis.total_revenue, kpis.invalid_statuses) == (5, 1)
    store = Warehouse(spark, warehouse)
    assert set(collect_rows(store.read("revenue_by_status"))) == {
        ("completed", 2, 12),
        (None, 1, None),
    }
    assert set(collect_rows(store.read("daily_revenue"))) == {(None, 3, 12)}
    assert store.read("order_listing").count() == 3
