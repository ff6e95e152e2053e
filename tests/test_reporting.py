import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import collect_as_map
from tillworks.operators import daily_report, rules, suites
from tillworks.plans import reporting

RUN_TIME = datetime(2025, 1, 1, 6)


def test_daily_report_writes_single_json_object_with_sorted_breakdowns(
    spark, sources, warehouse
):
    reporting.daily_report(spark, sources["awkward"], warehouse, RUN_TIME)
    record = json.loads(
        "".join(path.read_text() for path in Path(warehouse).rglob("part-*.json"))
    )
    assert record["run_time"].startswith("2025-01-01T06:00")
    for section in daily_report.SECTIONS:
        counts = [entry["count"] for entry in record[section]]
        assert len(counts) > 1 and counts == sorted(counts, reverse=True)
    assert sum(entry["count"] for entry in record["status"]) == record["total_orders"]


@pytest.mark.parametrize(
    ("orders", "concern", "advice"),
    [
        ([], "no orders at all", "order files"),
        ([{"total_payment_value": -1}], "failed 1 of", "corrected"),
        (
            [{"delivery_speed_tier": "Slow"}, {}],
            "50% of deliveries were slow",
            "carriers",
        ),
        (
            [{}],
            "100% of orders come from buyers who have not returned",
            "first-time buyers",
        ),
        ([{"customer_segment": "Loyal"}], "None today", "No action"),
    ],
)
def test_narrative_recommends_action_for_most_severe_concern(
    report_of, orders, concern, advice
):
    report_df = report_of(*orders)
    results_df = rules.validate(report_df, suites.build_report_rules(rows=(1, 9)))
    record = daily_report.build_report_record(report_df, results_df, RUN_TIME).first()
    sections = daily_report.plain_language(record.asDict(recursive=True))
    assert concern in sections["Concerns"]
    assert advice in sections["Recommendation"]


def test_narrative_includes_correct_totals_within_word_limit(spark, built):
    totals = reporting.report_totals(spark, *built("sample")).first()
    sections = collect_as_map(
        reporting.daily_report_narrative(spark, *built("sample")), "heading", "text"
    )
    assert f"{totals.total_orders:,} orders" in sections["Sales"]
    assert f"${totals.total_revenue:,.2f}" in sections["Sales"]
    assert len(" ".join(sections.values()).split()) < 250


def test_custom_writer_receives_report_record(spark, built):
    def stub_writer(stats):
        return {"Orders": str(stats["total_orders"])}

    narrative_df = reporting.daily_report_narrative(
        spark, *built("empty"), writer=stub_writer
    )
    assert narrative_df.collect() == [(1, "Orders", "0")]
