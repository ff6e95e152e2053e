"""Build and materialise the data models, individually or all together."""

from collections.abc import Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import literal, aliased_columns
from tillworks.operators import marts
from tillworks.operators.frames import union_all
from tillworks.plans.bookkeeping import logged_run, utc_now
from tillworks.plans.catalog import (
    BUYERS,
    DERIVED_MODELS,
    MODELS,
    REPORT,
    SHOP_FACT,
    Catalog,
    raw_inputs,
    get_raw_versions,
)
from tillworks.sources.schemas import RAW_TABLES
from tillworks.sources.storage import COMPRESSION_CODEC, ScratchSpace
from tillworks.sources.warehouse import StagedWrite, Warehouse


def build_models(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild all fifteen models, log the run, and return their row and distinct key counts.

    No model is published until all are staged, so a failure during staging does not affect readers.
    """
    store = Warehouse(spark, warehouse, source)
    with logged_run(store, "build_models", run_time or utc_now()) as run:
        staged_models = stage_models(store, MODELS)
        store.publish_all(staged_models.values())
        counts_df = store.overwrite(
            "model_sizes", union_all(map(_count_rows_and_keys, staged_models.values()))
        )
        run.rows_processed = counts_df.selectExpr("sum(row_count)").first()[0]
    return counts_df


def stage_models(store: Warehouse, names: Collection[str]) -> dict[str, StagedWrite]:
    """Stage models from the raw tables concurrently, in dependency order, without publishing."""
    store = store.rooted()
    versions = {table: store.version(table) for table in RAW_TABLES}
    staged_models: dict[str, StagedWrite] = {}
    futures: dict[str, Future[DataFrame]] = {}

    def are_bucketed(tables: Collection[str]) -> bool:
        bucketed = (
            table for table in tables if table in MODELS and MODELS[table].bucket_by
        )
        return all(
            table in staged_models and staged_models[table].in_buckets
            for table in bucketed
        )

    def write_model(name: str) -> DataFrame:
        model = DERIVED_MODELS[name]
        inputs = [
            futures[dep].result() if dep in DERIVED_MODELS else store.read(dep)
            for dep in model.inputs
        ]
        bucket_options = (
            {"in_buckets": are_bucketed(model.inputs)} if model.joins_buckets else {}
        )
        df = model.apply(inputs, scratch.save, **bucket_options)
        if name not in names:
            return scratch.save(df, compression=COMPRESSION_CODEC)
        if model.bucket_by:
            staged = store.draft_buckets(
                name, df, model.bucket_by, compression=COMPRESSION_CODEC
            )
        else:
            staged = store.draft(
                name, df, model.partition_by, compression=COMPRESSION_CODEC
            )
        staged_models[name] = _with_lineage(
            staged, {table: versions[table] for table in raw_inputs(name)}, {}
        )
        return staged.rows

    def submit_with_dependencies(name: str) -> None:
        if name in DERIVED_MODELS and name not in futures:
            for table in DERIVED_MODELS[name].inputs:
                submit_with_dependencies(table)
            futures[name] = pool.submit(
                inheritable_thread_target(store.spark)(write_model), name
            )

    with ScratchSpace(store.spark) as scratch, ThreadPoolExecutor(
        len(DERIVED_MODELS)
    ) as pool:
        for name in names:
            submit_with_dependencies(name)
        for future in futures.values():
            future.result()
    return {name: staged_models[name] for name in names}


def stage_model(
    store: Warehouse,
    name: str,
    rows: DataFrame,
    versions: Mapping[str, str],
    parameters: Mapping[str, int],
) -> StagedWrite:
    """Stage a model's rows, recording the raw table versions and build parameters as lineage."""
    return _with_lineage(
        store.draft(name, rows, MODELS[name].partition_by), versions, parameters
    )


def stg_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the shop's cleaned orders."""
    return _rebuild_model("stg_orders", Catalog(spark, source, warehouse))


def stg_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the shop's cleaned customers."""
    return _rebuild_model("stg_customers", Catalog(spark, source, warehouse))


def fct_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the shop's order fact table, enriched with customer attributes."""
    return _rebuild_model(SHOP_FACT, Catalog(spark, source, warehouse))


def stg_market_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the marketplace's cleaned orders."""
    return _rebuild_model("stg_market_orders", Catalog(spark, source, warehouse))


def stg_market_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the marketplace's cleaned customers."""
    return _rebuild_model("stg_market_customers", Catalog(spark, source, warehouse))


def stg_market_order_items(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the cleaned order items."""
    return _rebuild_model("stg_market_order_items", Catalog(spark, source, warehouse))


def stg_market_order_payments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the cleaned payments."""
    return _rebuild_model(
        "stg_market_order_payments", Catalog(spark, source, warehouse)
    )


def stg_market_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the cleaned products with English category names."""
    return _rebuild_model("stg_market_products", Catalog(spark, source, warehouse))


def stg_market_sellers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the cleaned sellers."""
    return _rebuild_model("stg_market_sellers", Catalog(spark, source, warehouse))


def dim_market_customers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    repeat_from: int = marts.REPEAT_FROM,
    loyal_from: int = marts.LOYAL_FROM,
) -> DataFrame:
    """Rebuild the buyer dimension with the given minimum order counts for Repeat and Loyal."""
    catalog = Catalog(spark, source, warehouse)
    return _rebuild_model(
        BUYERS, catalog, repeat_from=repeat_from, loyal_from=loyal_from
    )


def dim_market_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with one row per product."""
    return _rebuild_model("dim_market_products", Catalog(spark, source, warehouse))


def dim_market_sellers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the seller dimension, with one row per seller."""
    return _rebuild_model("dim_market_sellers", Catalog(spark, source, warehouse))


def dim_market_payments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the payment dimension, with each order's amount paid and payment method."""
    return _rebuild_model("dim_market_payments", Catalog(spark, source, warehouse))


def fct_market_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the marketplace's order fact table, with item totals and primary category."""
    return _rebuild_model("fct_market_orders", Catalog(spark, source, warehouse))


def rpt_market_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    fast_days: int = marts.FAST_DAYS,
    normal_days: int = marts.NORMAL_DAYS,
) -> DataFrame:
    """Rebuild the wide order table, partitioned by order year.

    Reuses the segment thresholds of the materialised buyer dimension, if it exists.
    """
    catalog = Catalog(spark, source, warehouse)
    segment_params = catalog.store.notes(BUYERS).get("parameters", {})
    thresholds = marts.ReportThresholds(
        **segment_params, fast_days=fast_days, normal_days=normal_days
    )
    return rebuild_report(catalog, thresholds)


def rebuild_report(catalog: Catalog, thresholds: marts.ReportThresholds) -> DataFrame:
    """Rebuild ``rpt_market_orders`` using an existing catalog."""
    versions = get_raw_versions(catalog.store, REPORT)
    staging_tables = (
        f"stg_market_{t}"
        for t in ("orders", "customers", "order_items", "order_payments")
    )
    inputs = map(catalog.current, (*staging_tables, "dim_market_products"))
    with ScratchSpace(catalog.spark) as scratch:
        df = marts.build_report_from_staging(*inputs, scratch.save, thresholds)
        staged = stage_model(catalog.store, REPORT, df, versions, thresholds._asdict())
    catalog.store.publish(staged)
    return staged.rows


def _rebuild_model(name: str, catalog: Catalog, **parameters: int) -> DataFrame:
    versions = get_raw_versions(catalog.store, name)
    with ScratchSpace(catalog.spark) as scratch:
        df = catalog.derive(name, scratch.save, **parameters)
        staged = stage_model(catalog.store, name, df, versions, parameters)
    catalog.store.publish(staged)
    return staged.rows


def _with_lineage(
    staged: StagedWrite, versions: Mapping[str, str], parameters: Mapping[str, int]
) -> StagedWrite:
    return replace(staged, notes={"versions": versions, "parameters": parameters})


def _count_rows_and_keys(model: StagedWrite) -> DataFrame:
    return model.rows.agg(
        *aliased_columns(
            model_name=literal(model.table),
            row_count="count(*)",
            distinct_keys=f"count(DISTINCT {model.rows.columns[0]})",
        )
    )
