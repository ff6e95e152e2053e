"""Preset jobs for the 2024 year-end review, with fixed timestamps, thresholds and filters.

Results do not depend on when the jobs run. Use them as examples for configuring your own review.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import days_between
from tillworks.functions.numbers import mean, to_money
from tillworks.operators.business import Slice, build_slice_overviews
from tillworks.operators.health import Threshold
from tillworks.plans.adhoc import run_sql
from tillworks.plans.agents import run_agent
from tillworks.plans.answers import answer_all
from tillworks.plans.archive import log_rejected_lines
from tillworks.plans.catalog import REPORT, Catalog, open_table
from tillworks.plans.learning import cluster_buyers
from tillworks.plans.operations import (
    DEFAULT_THRESHOLDS,
    ThresholdConfig,
    evaluate_thresholds,
)
from tillworks.plans.outlet import run_outlet_batch

YEAR_END_BATCH_TIME = datetime(2025, 1, 1, 6)
YEAR_END_CHECK_TIME = datetime(2025, 1, 1, 7)
JANUARY_FILES_CHECK_TIME = datetime(2025, 1, 29, 7)

YEAR_END_EXPECTATIONS = ThresholdConfig(
    YEAR_END_CHECK_TIME,
    (
        *DEFAULT_THRESHOLDS,
        Threshold("dim_market_returns", "order_id", min_rows=1),
        Threshold("raw_orders", "order_id", min_rows=1, is_active=False),
    ),
)

SAVED_SLICES = {
    "year": Slice(order_year=2024),
    "loyal_state": Slice(customer_segment="Loyal", customer_state="KV"),
    "narrow": Slice(2024, "One Time", "KV", "home_textiles"),
    "quoted": Slice(primary_category="kids' toys"),
}

SAVED_QUESTIONS = (
    "Why is retention low?",
    "Which state pays off best?",
    "What makes delivery fast?",
    "Where do the biggest revenue opportunities lie?",
    "What most threatens revenue growth?",
    "Which category deserves more investment?",
)

FREIGHT_RATIO_BY_CITY_SQL = f"""
    SELECT customer_state,
           customer_city,
           count(*) AS orders,
           {to_money("sum(total_order_value)")} AS revenue,
           {mean("freight_pct_of_order", 2)} AS avg_freight_pct,
           {days_between("max(ordered_at)", ":as_of")} AS days_since_last_order
    FROM rpt_market_orders
    WHERE order_year = :year
    GROUP BY customer_state, customer_city
"""


def year_end_thresholds(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the threshold checks as of the morning after year end."""
    return evaluate_thresholds(Catalog(spark, source, warehouse), YEAR_END_EXPECTATIONS)


def year_end_monitor(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the monitor agent's health statuses as of the morning after year end."""
    return run_agent(
        "monitor", Catalog(spark, source, warehouse), YEAR_END_EXPECTATIONS
    )


def year_end_quality_review(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the quality agent's grades and evidence as of the morning after year end."""
    return run_agent(
        "quality", Catalog(spark, source, warehouse), YEAR_END_EXPECTATIONS
    )


def saved_overviews(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the eight dashboard panels for each saved slice."""
    return build_slice_overviews(
        open_table(REPORT, spark, source, warehouse), SAVED_SLICES
    )


def saved_answers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Answer the six saved questions for all orders and for each saved slice."""
    report_df = open_table(REPORT, spark, source, warehouse)
    return answer_all(report_df, {"all": Slice(), **SAVED_SLICES}, SAVED_QUESTIONS)


def year_end_outlet_batch(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the outlet's daily batch as of the morning after year end."""
    return run_outlet_batch(spark, source, warehouse, YEAR_END_BATCH_TIME)


def year_end_buyer_clusters(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Group buyers into five clusters, with recency measured as of year end."""
    return cluster_buyers(spark, source, warehouse, YEAR_END_CHECK_TIME)


def year_end_freight_ratio(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute freight as a percentage of order value per city for the year under review."""
    parameters = {
        "year": YEAR_END_CHECK_TIME.year - 1,
        "as_of": YEAR_END_CHECK_TIME.date(),
    }
    return run_sql(spark, source, FREIGHT_RATIO_BY_CITY_SQL, parameters, warehouse)


def january_rejections_log(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Log a warning for each rejected record that landed in January and return the activity log."""
    return log_rejected_lines(spark, source, warehouse, JANUARY_FILES_CHECK_TIME)
