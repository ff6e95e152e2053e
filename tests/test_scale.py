"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    configured,
    write_landing_file,
    get_physical_plan,
    collect_rows,
    write_source,
)
from tillworks.functions.expressions import aliased_columns
from tillworks.operators import (
    business,
    daily_report,
    insights,
    marts,
    records,
    rules,
    suites,
)
from tillworks.operators.joins import SaltedTable, lookup_join
from tillworks.plans import dashboards, ingestion, operations, presets
from tillworks.plans.catalog import MODELS, REPORT, Catalog
from tillworks.sources.landing import list_landing_folder, read_files
from tillworks.sources.schemas import RAW_TABLES
from tillworks.sources.storage import ScratchSpace
from tillworks.statements import build_query

# Simulate large tables: disable automatic broadcast joins and lower AQE size thresholds to 4 KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def max_partition_fraction(frame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in frame.select(F.spark_partition_id(), F.hash("*")).collect()
    )
    return max(sizes.values()) / sizes.total()


def scanned_tables(frame) -> list[str]:
    return re.findall(r"Location: .*/((?:raw|rpt)_\w+)", get_physical_plan(frame))


def get_shuffle_columns(frame) -> list[str]:
    """Return the plan text listing the input columns of each shuffle."""
    return re.findall(r"\(\d+\) Exchange\nInput.*", get_physical_plan(frame))


def make_skewed_df(spark, hot_key: str, num_partitions: int = 16):
    df = spark.range(60_000, numPartitions=num_partitions)
    return df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = (
        spark.range(60_000)
        .groupBy(*aliased_columns(key="id DIV 2"))
        .agg(*aliased_columns(total="sum(id)"))
    )
    with configured(spark, LARGE_SCALE_CONF):
        baseline_df = skewed_df.join(lookup_df, "key", "left")
        result_df = lookup_join(skewed_df, lookup_df, "key")
        assert max_partition_fraction(baseline_df) > 0.33
        assert max_partition_fraction(result_df) < 0.05
        assert collect_rows(result_df) == collect_rows(baseline_df)


@pytest.mark.parametrize("partitions", [1, 16])
def test_salted_left_join_handles_right_side_skew(spark, partitions):
    left_df = spark.range(-5, 3000).selectExpr("nullif(id DIV 2, 7) AS key", "id")
    right_df = make_skewed_df(spark, "1", partitions)
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = SaltedTable.of(right_df, "key", rows_per_salt=500).left_join(
            left_df
        )
        assert max_partition_fraction(joined_df) < 0.2
        assert collect_rows(joined_df) == collect_rows(
            left_df.join(right_df, "key", "left")
        )


def test_revenue_by_status_avoids_many_to_many_join_explosion(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_orders=[(n, "GUEST", None, "pending", 2) for n in range(100_000)],
        raw_customers=[("GUEST", "Guest", n) for n in range(100_000)],
    )
    assert dashboards.revenue_by_status(spark, source).first() == (
        "pending",
        10**10,
        2 * 10**10,
    )


def test_all_large_report_joins_use_skew_join_optimization(spark, tmp_path):
    def key_expr(hot_remainder: int) -> str:
        return f"if(id % 3 = {hot_remainder}, 'hot', md5(string(id)))"

    key_exprs_by_table = {
        "raw_market_orders": {"order_id": key_expr(0), "customer_id": key_expr(1)},
        "raw_market_customers": {
            "customer_id": key_expr(3),
            "customer_unique_id": key_expr(2),
        },
        "raw_market_order_items": {"order_id": key_expr(3), "product_id": key_expr(2)},
        "raw_market_order_payments": {"order_id": key_expr(3)},
        "raw_market_products": {
            "product_id": key_expr(3),
            "product_category_name": key_expr(3),
        },
        "raw_market_category_translation": {"product_category_name": key_expr(3)},
    }
    default_exprs = {
        "timestamp_ntz": "timestamp_seconds(hash(id))",
        "string": "sha1(string(id))",
    }
    for name, key_exprs in key_exprs_by_table.items():
        columns = [
            f"CAST({key_exprs.get(column, default_exprs.get(sql_type, 'id'))} AS {sql_type}) AS {column}"
            for column, sql_type, _ in RAW_TABLES[name].fields
        ]
        df = spark.range(60_000, numPartitions=8).selectExpr(*columns)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        summary_df = Catalog(spark, str(tmp_path))[REPORT].selectExpr(
            "count(*)", "max(hash(*))"
        )
        assert summary_df.collect()[0][0] == 60_000
    # Six joins: items to products, orders to items and payments, two on customer, one on buyer.
    assert (
        len(re.findall(r"\) SortMergeJoin\(skew=true\)", get_physical_plan(summary_df)))
        == 6
    )


def test_salting_does_not_cap_number_of_hot_keys(spark):
    df = spark.range(45_000).selectExpr("id DIV 3 AS key")
    assert SaltedTable.of(df, "key", rows_per_salt=2).heavy.count() == 15_000


def test_report_build_scans_each_table_once_with_16_shuffles(spark, sources):
    catalog = Catalog(spark, sources["sample"])
    staging_tables = [
        f"stg_market_{t}"
        for t in ("orders", "customers", "order_items", "order_payments")
    ]
    input_dfs = [catalog[name] for name in (*staging_tables, "dim_market_products")]
    with configured(spark, LARGE_SCALE_CONF), ScratchSpace(spark) as scratch:
        step_dfs = []

        def spy_save(df):
            step_dfs.append(df)
            return scratch.save(df)

        step_dfs.append(marts.build_report_from_staging(*input_dfs, spy_save))
        assert sum(len(get_shuffle_columns(step_df)) for step_df in step_dfs) == 16
        assert set(Counter(sum(map(scanned_tables, step_dfs), [])).values()) == {1}


def test_raw_line_text_is_never_shuffled(spark, tmp_path):
    landing = write_landing_file(
        tmp_path, "raw_market_sellers", "1.csv", "a,,,", "made-up broken record"
    )
    with configured(spark, LARGE_SCALE_CONF), ScratchSpace(spark) as scratch:
        lines_df = read_files(list(list_landing_folder(spark, landing)), scratch)
        audit_df = records.audit_files(lines_df)
        valid_df, failed_df = ingestion.split_by_outcome(
            lines_df, scratch.save(audit_df)
        )
        (shuffle_columns,) = get_shuffle_columns(audit_df)
        assert not re.search("line_text|value", shuffle_columns)
        assert not get_shuffle_columns(
            records.parse_raw_rows(valid_df, "raw_market_sellers")
        ) + get_shuffle_columns(failed_df)


def test_models_avoid_cartesian_joins_and_forced_broadcasts(spark, sources):
    catalog = Catalog(spark, sources["sample"])
    with configured(spark, LARGE_SCALE_CONF):
        for name in MODELS:
            plan = get_physical_plan(catalog[name])
            assert not re.search(
                "Cartesian|NestedLoop|EvalPython|Window|Broadcast", plan
            ), name


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (operations.data_freshness, {"raw_market_orders"}),
        (dashboards.revenue_trend, {"raw_market_orders", "raw_market_order_items"}),
        (
            dashboards.payment_share,
            {
                "raw_market_orders",
                "raw_market_order_items",
                "raw_market_order_payments",
            },
        ),
    ],
)
def test_query_on_unmaterialized_models_scans_only_required_tables(
    spark, sources, query, tables
):
    assert sorted(scanned_tables(query(spark, sources["sample"]))) == sorted(tables)


@pytest.mark.parametrize(
    "operator",
    [
        business.business_overview,
        business.filter_cube,
        insights.answer_all,
        daily_report.report_totals,
        lambda report_df: business.build_slice_overviews(
            report_df, presets.SAVED_SLICES
        ),
        lambda report_df: rules.validate(report_df, suites.build_report_rules()),
    ],
)
def test_metrics_are_computed_in_single_scan(spark, built, operator):
    assert scanned_tables(operator(Catalog(spark, *built("sample"))[REPORT])) == [
        REPORT
    ]


def test_dashboard_filters_are_pushed_down_to_scan(spark, built):
    plan = get_physical_plan(
        dashboards.filtered_overview(spark, *built("sample"), period=2024, state="KV")
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2024", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(customer_state,KV\)", plan)
    assert "customer_city" not in re.search("ReadSchema: .*", plan)[0]


def test_records_are_validated_and_parsed_without_shuffle(spark, sources):
    lines_df = Catalog(spark, sources["sample"])["landing_lines"]
    assert "Exchange" not in get_physical_plan(records.get_rejected_lines(lines_df))
    parse_plan = get_physical_plan(records.parse_raw_rows(lines_df, "raw_orders"))
    assert "Exchange" not in parse_plan and "EqualTo(feed,raw_orders)" in parse_plan
