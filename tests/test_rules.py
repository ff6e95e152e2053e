import pytest

from tests.support import collect_as_map, collect_rows
from tillworks.operators import rules, suites
from tillworks.operators.frames import create_literal_df
from tillworks.plans import quality
from tillworks.plans.catalog import REPORT
from tillworks.sources.warehouse import Warehouse


def make_int_df(spark, values):
    return create_literal_df(spark, ({"n": value} for value in values), "n int")


@pytest.mark.parametrize(
    ("rule", "values", "verdict"),
    [
        (rules.expect_not_null("n"), [1, None], (2, 1, False)),
        (rules.expect_not_null("n"), [], (0, 0, True)),
        (rules.expect_unique("n"), [1, 1, 1, 2], (4, 3, False)),
        (rules.expect_unique("n"), [1, None, None], (1, 0, True)),
        (rules.expect_in_set("n", [1, 2]), [1, 3, None], (2, 1, False)),
        (
            rules.expect_in_set("n", [1], mostly=0.95),
            [1] * 19 + [2, None],
            (20, 1, True),
        ),
        (rules.expect_in_set("n", [1], mostly=0.95), [1] * 18 + [2, 2], (20, 2, False)),
        (rules.expect_between("n", 0, 5), [0, 5, None], (2, 0, True)),
        (rules.expect_between("n", 0, None), [-1, 999], (2, 1, False)),
        (rules.expect_mean_between("n", 1.5, 2), [1, 2, None], (1.5, None, True)),
        (rules.expect_mean_between("n", 2, 3), [1, 2, 2], (5 / 3, None, False)),
        (rules.expect_mean_between("n", 0, 9), [None], (None, None, False)),
        (rules.expect_row_count(1, 2), [None, None], (2, None, True)),
        (rules.expect_row_count(1, 2), [], (0, None, False)),
    ],
)
def test_rule_reports_observed_unexpected_and_passed(spark, rule, values, verdict):
    results_df = rules.validate(make_int_df(spark, values), [rule])
    assert results_df.select("observed", "unexpected", "passed").collect() == [verdict]


def test_quality_gate_error_lists_all_failed_rules(spark):
    suite = [
        rules.expect_not_null("n"),
        rules.expect_unique("n"),
        rules.expect_row_count(1, 9),
    ]
    assert (
        rules.enforce_quality_gate(rules.validate(make_int_df(spark, [1, 2]), suite))
        == 3
    )
    with pytest.raises(
        rules.QualityGateError, match="2 of 3 rules failed: n_not_null, n_unique"
    ):
        rules.enforce_quality_gate(
            rules.validate(make_int_df(spark, [1, 1, None]), suite)
        )


def test_all_report_rules_pass_on_valid_data_and_fail_on_invalid_data(report_of):
    suite = suites.build_report_rules(rows=(1, 1))
    null_fields = dict.fromkeys(
        ["order_id", "customer_id", "order_status", "ordered_at"]
    )
    categorical_cols = [
        "order_status",
        "delivery_speed_tier",
        "customer_segment",
        "primary_payment_type",
    ]
    numeric_cols = ["total_order_value", "total_payment_value", "days_to_deliver"]
    invalid_df = report_of(
        null_fields,
        dict.fromkeys(categorical_cols, "?") | dict.fromkeys(numeric_cols, -1),
    )
    assert collect_rows(rules.validate(report_of({}), suite), "passed") == {(True,): 13}
    assert collect_rows(rules.validate(invalid_df, suite), "passed") == {(False,): 13}


def test_rule_with_tolerated_violations_is_graded_yellow(spark):
    suite = [
        rules.expect_between("n", 0, 1, mostly=0.5),
        rules.expect_unique("n"),
        rules.expect_row_count(0, 9),
    ]
    grades_df = rules.grade_results(
        rules.validate(make_int_df(spark, [1, 1, 2]), suite)
    )
    assert set(
        collect_rows(grades_df, "rule_kind", "unexpected_pct", "light", "quality_score")
    ) == {
        ("between", 33.33, "yellow", 66),
        ("unique", 66.67, "red", 66),
        ("row_count", None, "green", 66),
    }


def test_only_strict_rules_quarantine_rows(spark):
    suite = [
        rules.expect_unique("n"),
        rules.expect_between("n", 0, 9),
        rules.expect_in_set("n", [0], mostly=0.5),
    ]
    valid_df, invalid_df = rules.split_invalid_rows(
        make_int_df(spark, [1, 1, 2, 10, None, None]), suite
    )
    assert collect_rows(valid_df) == {(2,): 1, (None,): 2}
    assert collect_rows(invalid_df) == {(1, "n"): 2, (10, "n"): 1}


@pytest.mark.parametrize(("orders", "passed"), [(999, True), (1000, False)])
def test_checklist_allows_fewer_than_1000_zero_value_orders(report_of, orders, passed):
    checklist_df = suites.build_quality_checklist(
        report_of(*[{"total_order_value": 0}] * orders)
    )
    assert collect_as_map(checklist_df, "metric", "passed")["zero_values"] is passed


def test_failed_report_gate_still_writes_validation_results(spark, sources, warehouse):
    with pytest.raises(rules.QualityGateError):
        quality.report_gate(spark, sources["empty"], warehouse)
    results_df = Warehouse(spark, warehouse).read(quality.REPORT_VALIDATION_RESULTS)
    assert collect_rows(results_df, "rules_passed", "rules_total") == {(11, 13): 13}


def test_published_and_quarantined_rows_reconcile_with_report(spark, built):
    source, warehouse = built("awkward")
    quality.report_quarantine_publish(spark, source, warehouse)
    store = Warehouse(spark, warehouse)
    published = collect_rows(store.read(quality.PUBLISHED_REPORT))
    quarantined = collect_rows(
        store.read(quality.QUARANTINED_REPORT).drop("broken_columns")
    )
    assert published and quarantined
    assert published + quarantined == collect_rows(store.read(REPORT))
