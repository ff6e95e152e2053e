"""Rule-based findings and answers in plain language. No external service is used."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import actions, advice
from tillworks.operators.business import Slice
from tillworks.operators.frames import create_literal_df
from tillworks.plans.catalog import REPORT, Catalog, open_table
from tillworks.plans.dashboards import ALL, build_slice

_ANSWER_SCHEMA = """slice_name string, question_no int, total_orders bigint,
    total_revenue decimal(28,2), avg_order_value double, avg_delivery_days double,
    retention_rate double, insight string, action string"""


def recommended_actions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write an explanation and a recommended action for each quality and insight finding."""
    catalog = Catalog(spark, source, warehouse)
    with catalog.computed_once(REPORT) as report:
        return catalog.store.overwrite(
            "recommended_actions", actions.recommend_actions(report)
        )


def answer_question(
    spark: SparkSession,
    source: str,
    question: str,
    warehouse: str | None = None,
    period: str = ALL,
    segment: str = ALL,
    state: str = ALL,
    category: str = ALL,
) -> DataFrame:
    """Answer a business question for the given dashboard filters, with metrics and one action."""
    report = open_table(REPORT, spark, source, warehouse)
    slices = {"chosen": build_slice(period, segment, state, category)}
    return answer_all(report, slices, [question]).drop("slice_name", "question_no")


def answer_all(
    report: DataFrame, slices: Mapping[str, Slice], questions: Sequence[str]
) -> DataFrame:
    """Answer each question for each slice in one scan. Collects one row per slice to the driver."""
    slice_summaries = advice.summarise_slices(
        advice.compute_group_metrics(report, slices), list(slices)
    ).collect()
    answers = (
        {
            **row.asDict(),
            "question_no": question_no,
            **advice.render_advice(topic, row)._asdict(),
        }
        for row in slice_summaries
        for question_no, topic in enumerate(map(advice.topic_of, questions), start=1)
    )
    return create_literal_df(report.sparkSession, answers, _ANSWER_SCHEMA)
