import pytest
from pyspark.errors import ParseException

from tests.support import collect_as_map, collect_rows
from tillworks.operators.advice import Advice
from tillworks.plans import answers, presets
from tillworks.plans.adhoc import run_sql, warehouse_catalog
from tillworks.plans.catalog import REPORT
from tillworks.plans.investigation import Query, agent_open_investigation
from tillworks.sources.warehouse import Warehouse


def test_run_sql_resolves_raw_tables_logs_models_and_results(spark, built):
    source, warehouse = built("awkward")
    sql = """
        WITH sizes AS (SELECT count(*) AS models FROM model_sizes)
        SELECT (SELECT count(*) FROM RAW_ORDERS), (SELECT count(*) FROM agent_activity_log),
               (SELECT count(*) > 0 FROM dim_market_sellers), models
        FROM sizes;
    """
    assert run_sql(spark, source, sql, warehouse=warehouse).collect() == [
        (165, 25, True, 15)
    ]
    assert spark.catalog.listTables() == []


def test_run_sql_treats_parameters_and_braces_as_literals(spark, sources):
    text = "x' OR '1'='1 {raw_orders} ${env:HOME}"
    sql = "SELECT :text, '{a}', count(*) FROM raw_orders WHERE status = :text -- none"
    assert run_sql(spark, sources["awkward"], sql, {"text": text}).first() == (
        text,
        "{a}",
        0,
    )


def test_run_sql_first_row_respects_order_by(spark, sources):
    def collect_first_row(sql):
        return run_sql(spark, sources["awkward"], sql, first_row=True).collect()

    assert collect_first_row(
        "SELECT log_id FROM agent_activity_log ORDER BY log_id DESC"
    ) == [("id9",)]
    assert collect_first_row("SELECT * FROM run_log WHERE false") == []


@pytest.mark.parametrize(
    "sql", ["DROP TABLE raw_orders", "INSERT INTO other VALUES (1)"]
)
def test_run_sql_rejects_ddl_and_dml(spark, sources, sql):
    with pytest.raises(ParseException):
        run_sql(spark, sources["empty"], sql)


def test_drill_down_finds_seeded_root_cause(spark, sources, report_of, warehouse):
    root_cause = ("O'X", "toys")
    orders = [
        {
            "customer_state": state,
            "primary_category": category,
            "delivery_status": (
                "Late" if (state, category) == root_cause or n == 0 else "On Time"
            ),
        }
        for state in ("A", "B", "O'X", None)
        for category in ("toys", "books", None)
        for n in range(20)
    ]
    Warehouse(spark, warehouse).overwrite(REPORT, report_of(*orders))

    def get_answer(question):
        steps_df = agent_open_investigation(
            spark, sources["empty"], warehouse, question
        )
        return steps_df.filter("kind = 'answer'").first().text

    assert "customer_state is O'X and primary_category is toys: 20 of 20" in get_answer(
        "Why so late?"
    )
    assert Warehouse(spark, warehouse).read("investigation_evidence_1").count() == 3
    assert "spread evenly" in get_answer("Who cancels?")


def test_analyst_receives_schema_errors_and_full_results(spark, sources, warehouse):
    # Scripted stub in place of an LLM.
    def stub_analyst(brief, steps):
        assert brief.tables[REPORT]["total_order_value"] == "decimal(14,2)"
        if not steps:
            return Query("guess", "SELECT revenue FROM rpt_market_orders")
        if steps[-1].error:
            return Query("retry", "SELECT id FROM range(1000)")
        if len(steps) == 2:
            return Query("follow up", f"SELECT max(id) AS last FROM {steps[-1].table}")
        return Advice(f"The last is {steps[-1].rows.first().last}.", "None.")

    steps_df = agent_open_investigation(
        spark, sources["empty"], warehouse, "Anything?", stub_analyst
    )
    assert collect_as_map(steps_df, "step_no", "text")[5] == "The last is 999."
    evidence_df = Warehouse(spark, warehouse).read(
        collect_as_map(steps_df, "step_no", "evidence")[3]
    )
    assert evidence_df.count() == collect_as_map(steps_df, "step_no", "rows")[3] == 1000


def test_catalog_lists_queryable_tables_and_columns(spark, built):
    source, warehouse = built("empty")
    catalog_df = warehouse_catalog(spark, source, warehouse)
    assert len(collect_rows(catalog_df, "table_name")) == 26
    assert collect_rows(
        run_sql(spark, source, "SELECT * FROM warehouse_catalog")
    ) == collect_rows(catalog_df)
    columns_df = catalog_df.filter(f"table_name = '{REPORT}'").orderBy("ordinal")
    report_df = run_sql(spark, source, f"SELECT * FROM {REPORT}", warehouse=warehouse)
    assert columns_df.select("column_name", "data_type").collect() == report_df.dtypes
    assert warehouse_catalog(spark, f"{source}/nowhere").isEmpty()


@pytest.fixture(scope="module")
def planted(spark, sources, report_of, tmp_path_factory) -> tuple[str, str]:
    """Seed six low-value, fast one-time orders and two high-value, slow loyal-customer orders."""
    high_value_order = {
        "customer_state": "ZZ",
        "customer_segment": "Loyal",
        "primary_category": "pianos",
        "total_order_value": 900,
        "days_to_deliver": 21,
        "delivery_speed_tier": "Slow",
        "order_day_of_week": 5,
        "order_month_num": 2,
    }
    warehouse_dir = str(tmp_path_factory.mktemp("planted"))
    Warehouse(spark, warehouse_dir).overwrite(
        REPORT, report_of(*[{}] * 6, high_value_order, high_value_order)
    )
    return sources["empty"], warehouse_dir


@pytest.mark.parametrize(
    ("question", "in_answer", "in_action"),
    [
        (
            "Why is our retention so low?",
            "place 25.0% of them, from 0.0% in toys",
            "toys",
        ),
        (
            "Which state gives the best ROI?",
            "ZZ brings the most order value, 1800.00",
            "ZZ",
        ),
        ("What is behind fast delivery?", "from 5.0 days in KV to 21.0 in ZZ", "ZZ"),
        ("Where are our revenue opportunities?", "most in pianos, at 900.00", "pianos"),
        ("What is the main risk to revenue growth?", "ZZ, which brings 75.0%", "ZZ"),
        (
            "Why is revenue growth slowing?",
            "2024-03, brought 600.00 against 1800.00",
            "ZZ",
        ),
        ("Which product category should we invest in?", "category is pianos", "pianos"),
        ("Which segment drives most revenue?", "The Loyal segment", "Loyal"),
        (
            "Which states have the best and worst delivery?",
            "5.0 days in KV to 21.0 in ZZ",
            "ZZ",
        ),
        (
            "How does order value relate to delivery speed?",
            "Slow deliveries are worth most",
            "300",
        ),
        (
            "Which day of week has most orders?",
            "Monday is the busiest day, with 6",
            "Monday",
        ),
        (
            "What % of revenue is from repeat vs one-time buyers?",
            "bring 75.0% of all",
            "voucher",
        ),
        ("What is the weather like?", "No standing analysis fits", "pianos"),
    ],
)
def test_investigation_returns_evidence_answer_and_action(
    spark, planted, question, in_answer, in_action
):
    steps_df = agent_open_investigation(spark, *planted, question)
    text_by_kind = collect_as_map(steps_df, "kind", "text")
    assert in_answer in text_by_kind["answer"] and in_action in text_by_kind["action"]
    assert collect_as_map(steps_df, "kind", "rows")["query"] > 1


def test_answers_respect_filters(spark, planted):
    source, warehouse = planted
    question = "Which category is best?"
    answer = answers.answer_question(
        spark, source, question, warehouse, state="KV"
    ).first()
    assert answer[:5] == (6, 600, 100, 5, 0) and "toys" in answer.action
    steps_df = agent_open_investigation(spark, source, warehouse, question, state="KV")
    assert collect_as_map(steps_df, "kind", "text")["answer"] == answer.insight
    single_state_df = answers.answer_question(
        spark, source, "How is delivery?", warehouse, state="ZZ"
    )
    assert (
        "21.0 days on average, and no state stands apart"
        in single_state_df.first().insight
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_each_slice_has_six_distinct_answers_matching_its_kpis(spark, built, data):
    rows = presets.saved_answers(spark, *built(data)).collect()
    assert len(rows) == 30 and all(row.action for row in rows)
    for kpis in (
        presets.saved_overviews(spark, *built(data)).filter("panel = 'kpis'").collect()
    ):
        slice_rows = [row for row in rows if row.slice_name == kpis.slice_name]
        totals = {(row.total_orders, row.total_revenue) for row in slice_rows}
        assert totals == {(kpis.orders, kpis.revenue)}
        assert all(f"{kpis.orders} orders" in row.insight for row in slice_rows)
        assert len({row.insight for row in slice_rows}) == (6 if kpis.orders else 1)


def test_each_finding_has_metric_explanation_and_distinct_action(spark, planted):
    rows = answers.recommended_actions(spark, *planted).collect()
    assert {row[1:5] for row in rows} == {
        ("row_count", "*", "red", 8),
        ("segment_revenue", "Loyal", None, 1800),
        ("payment_revenue", "boleto", None, 2400),
        ("fastest_states", "KV", None, 5),
        ("slowest_states", "ZZ", None, 21),
        ("busiest_weekdays", "1", None, 6),
        ("value_by_delivery_speed", "Slow", None, 900),
        ("repeat_revenue_share", "returning", None, 75),
    }
    assert all(f" {row.figure:g}" in row.meaning for row in rows)
    assert len({row.action for row in rows}) == len(rows)
