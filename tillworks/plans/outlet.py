"""Daily batch job for the outlet, a second shop with the same table schemas as the main shop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import aliased_columns
from tillworks.operators.daily_report import unpivot_report_metrics
from tillworks.operators.frames import create_literal_df, union_all
from tillworks.plans.catalog import SHOP_FACT
from tillworks.plans.daily_batch import COMPLETIONS, daily_batch_run
from tillworks.plans.reporting import DAILY_REPORT
from tillworks.sources.schemas import OUTLET_TABLES
from tillworks.sources.warehouse import Warehouse


def run_outlet_batch(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the daily job on the outlet's tables and return step statuses and output metrics.

    This overwrites the warehouse's shop tables with outlet data, so use a dedicated warehouse.
    """
    store = Warehouse(spark, warehouse, source).rooted()
    store.overwrite_all(
        {raw: store.read(outlet) for outlet, raw in OUTLET_TABLES.items()}
    )
    steps = daily_batch_run(spark, source, store.root, run_time).selectExpr(
        "'step' AS section", "step_name AS item", "status", "double(observed) AS figure"
    )

    def compute_metric(name: str, df: DataFrame, agg_expr: str) -> DataFrame:
        return df.agg(
            *aliased_columns(
                section="'stored'", item=f"'{name}'", figure=f"double({agg_expr})"
            )
        )

    empty_df = create_literal_df(spark, [], "run_time timestamp_ntz")
    completions = store.read(COMPLETIONS) if store.exists(COMPLETIONS) else empty_df
    summary_dfs = [
        steps,
        compute_metric(
            "fact_amount", store.read(SHOP_FACT), "coalesce(sum(order_amount), 0)"
        ),
        compute_metric("completion_entries", completions, "count(*)"),
    ]
    if steps.filter("status <> 'success'").isEmpty():
        report_df = store.read_tagged(DAILY_REPORT, store.latest_tag(DAILY_REPORT))
        summary_dfs.append(unpivot_report_metrics(report_df).drop("latest_order_at"))
    return union_all(summary_dfs)
