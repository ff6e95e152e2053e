"""Data quality jobs: validation suites for the order tables, profiling and audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import literal
from tillworks.operators import audits, suites
from tillworks.operators.frames import union_all
from tillworks.operators.rules import (
    Rule,
    enforce_quality_gate,
    summarise_quality,
    split_invalid_rows,
    validate,
    with_summary,
)
from tillworks.plans.catalog import MODELS, REPORT, SHOP_FACT, Catalog, open_table
from tillworks.sources.schemas import RAW_TABLES
from tillworks.sources.warehouse import Warehouse

ORDERS_VALIDATION_RESULTS = "orders_verdicts"
GATE_VALIDATION_RESULTS = "orders_gate_verdicts"
REPORT_VALIDATION_RESULTS = "report_verdicts"
PUBLISHED_REPORT = "rpt_market_orders_published"
QUARANTINED_REPORT = "rpt_market_orders_quarantine"

_COUNT_RESULT_COLUMNS = (
    "rule_name",
    "bigint(observed) AS observed",
    "unexpected",
    "passed",
    "suite_passed",
)


def validate_and_write_results(
    store: Warehouse, table: str, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Validate ``rows`` and overwrite ``table`` with the results and their summary."""
    return store.overwrite(table, with_summary(validate(rows, rules)))


def orders_quality_suite(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Validate the shop fact table (six rules by default) and write the results."""
    catalog = Catalog(spark, source, warehouse)
    # Custom rules may reference any customer column, so they need the full table.
    fact_df = catalog[SHOP_FACT] if rules else catalog.shop_fact_for_counting()
    results_df = validate_and_write_results(
        catalog.store,
        ORDERS_VALIDATION_RESULTS,
        fact_df,
        rules or suites.build_orders_rules(),
    )
    return results_df.selectExpr(*_COUNT_RESULT_COLUMNS)


def orders_gate_suite(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Evaluate the daily job's four gate rules on the shop fact table without running the job."""
    fact_df = Catalog(spark, source, warehouse).shop_fact_for_counting()
    return with_summary(validate(fact_df, suites.build_orders_gate_rules())).selectExpr(
        *_COUNT_RESULT_COLUMNS
    )


def report_quality_suite(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Validate the wide order table (thirteen rules by default) and write the results."""
    results_df = _validate_report(Catalog(spark, source, warehouse), rules)
    return results_df.select(
        "rule_kind", "column_name", "observed", "unexpected", "passed"
    )


def report_gate(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Validate the wide order table, write the results, and raise if any rule failed."""
    results_df = _validate_report(Catalog(spark, source, warehouse), rules)
    enforce_quality_gate(results_df)
    return results_df


def quality_score(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the wide order table's pass count over its thirteen rules and its score out of 100."""
    report_df = open_table(REPORT, spark, source, warehouse)
    return summarise_quality(validate(report_df, suites.build_report_rules()))


def report_quarantine_publish(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish report rows that pass every strict rule; quarantine and return the rest.

    Follows write-audit-publish: valid rows are revalidated as written, before readers can see them.
    """
    catalog = Catalog(spark, source, warehouse)
    strict_rules = [rule for rule in suites.build_report_rules() if rule.rejects_rows]
    with catalog.computed_once(REPORT) as report_df:
        valid_df, invalid_df = split_invalid_rows(report_df, strict_rules)
        report_draft = catalog.store.draft(
            PUBLISHED_REPORT, valid_df, MODELS[REPORT].partition_by
        )
        quarantine_draft = catalog.store.draft(QUARANTINED_REPORT, invalid_df)
    enforce_quality_gate(validate(report_draft.rows, strict_rules))
    catalog.store.publish_all([quarantine_draft, report_draft])
    return quarantine_draft.rows.select(
        "order_id",
        "customer_id",
        "order_status",
        "ordered_at",
        "total_order_value",
        "total_payment_value",
        "broken_columns",
    )


def quality_metrics(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the order count and six defect counts for the wide order table."""
    return suites.compute_quality_metrics(open_table(REPORT, spark, source, warehouse))


def quality_checklist(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the seven checks for the operations dashboard."""
    return suites.build_quality_checklist(open_table(REPORT, spark, source, warehouse))


def console_checklist(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the five checks for the health console."""
    return suites.build_console_checklist(open_table(REPORT, spark, source, warehouse))


def quality_by_month(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count defects per month to identify when bad data was introduced."""
    return suites.count_defects_by_month(open_table(REPORT, spark, source, warehouse))


def column_profile(
    spark: SparkSession, source: str, warehouse: str | None = None, table: str = REPORT
) -> DataFrame:
    """Return the data type and null count of each column in a table."""
    return audits.profile_columns(open_table(table, spark, source, warehouse))


def value_distribution(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per status, delivery tier, customer segment and payment type."""
    return audits.compute_value_distribution(
        open_table(REPORT, spark, source, warehouse)
    )


def delivery_day_stats(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the mean and maximum delivery time."""
    return audits.compute_delivery_day_stats(
        open_table(REPORT, spark, source, warehouse)
    )


def non_positive_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find orders with a zero or negative value."""
    return audits.find_non_positive_orders(open_table(REPORT, spark, source, warehouse))


def freight_anomalies(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find orders whose freight cost exceeds their value."""
    return audits.find_freight_anomalies(open_table(REPORT, spark, source, warehouse))


def order_value_anomalies(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find orders whose value is zero, negative or below their freight cost."""
    return audits.order_value_anomalies(open_table(REPORT, spark, source, warehouse))


def raw_key_audit(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Audit raw tables for null keys, duplicates and conflicting versions after repeated loads."""
    catalog = Catalog(spark, source, warehouse)
    return union_all(
        audits.audit_keys(catalog[name], schema.key).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, schema in RAW_TABLES.items()
    )


def referential_integrity(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Audit raw rows that reference a missing order, customer, product, seller or translation."""
    catalog = Catalog(spark, source, warehouse)
    return union_all(
        audits.audit_orphans(catalog[child], catalog[parent], foreign_key).selectExpr(
            f"{literal(child)} AS child_table",
            f"{literal(foreign_key)} AS key_column",
            "*",
        )
        for child, foreign_key, parent in audits.RELATIONSHIPS
    )


def payment_reconciliation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report unpaid, underpaid and overpaid orders, and payments with no matching order."""
    catalog = Catalog(spark, source, warehouse)
    fact_df = catalog["fct_market_orders"]
    payments_df = catalog["dim_market_payments"]
    return audits.reconcile_payments(fact_df, payments_df)


def _validate_report(catalog: Catalog, rules: Sequence[Rule] | None) -> DataFrame:
    rules = rules or suites.build_report_rules()
    return validate_and_write_results(
        catalog.store, REPORT_VALIDATION_RESULTS, catalog[REPORT], rules
    )
