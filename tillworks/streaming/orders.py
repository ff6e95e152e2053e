"""Streaming jobs over raw orders: the shop's fact table, daily revenue and an hourly monitor."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import hour_start
from tillworks.functions.expressions import aliased_columns
from tillworks.functions.numbers import to_money
from tillworks.functions.text import trim_lower
from tillworks.operators import marts, staging
from tillworks.operators.suites import defect_count_exprs
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import (
    FILES_PER_BATCH,
    ROCKSDB_STATE_SETTINGS,
    read_stream,
    run_stream,
)

STREAMED_FACT = "streamed_fct_orders"
DAILY_REVENUE = "streamed_daily_revenue"
HOURLY_MONITOR = "hourly_order_monitor"


def stream_fct_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming shop orders, enrich them with customer details and append to a fact table.

    Customers are snapshotted once at startup. Restart the job to pick up new customers.
    """
    store = Warehouse(spark, warehouse, source).rooted()
    orders_df = staging.stg_orders(
        read_stream(spark, source, "raw_orders", files_per_batch)
    )
    with ScratchSpace(spark) as scratch:
        customers_df = staging.stg_customers(store.read("raw_customers"))
        details = marts.prepare_customer_details(customers_df, scratch.save)
        details = replace(details, dealt=scratch.save(details.dealt))

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            store.append(
                STREAMED_FACT, marts.with_customer_details(batch_df, details), tag
            )

        run_stream(orders_df, store, STREAMED_FACT, write_batch, interval)
    return store.read(STREAMED_FACT)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the shop's daily order count and revenue, counting duplicate rows once."""
    store = Warehouse(spark, warehouse).rooted()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        revenue_df = staging.stg_orders(batch_df).selectExpr(
            "order_date",
            "1L AS orders",
            "order_amount AS revenue",
            "if(is_completed, order_amount, 0) AS completed_revenue",
        )
        if store.exists(DAILY_REVENUE):
            revenue_df = revenue_df.unionByName(store.read(DAILY_REVENUE))
        sum_exprs = {
            name: to_money(f"coalesce(sum({name}), 0)")
            for name in revenue_df.columns[2:]
        }
        daily_df = revenue_df.groupBy("order_date").agg(
            *aliased_columns(orders="sum(orders)", **sum_exprs)
        )
        store.overwrite(DAILY_REVENUE, daily_df, tag)

    raw_df = read_stream(spark, source, "raw_orders", files_per_batch)
    deduplicated_df = deduplicate_stream(
        raw_df.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
    )
    run_stream(
        deduplicated_df,
        store,
        DAILY_REVENUE,
        write_batch,
        interval,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )
    return store.read(DAILY_REVENUE)


def stream_hourly_monitor(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of rows, null keys and invalid statuses, and the latest order time.

    State holds one row per hour with orders, so it grows with the time range, not order volume.
    """
    store = Warehouse(spark, warehouse).rooted()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        store.overwrite(HOURLY_MONITOR, batch_df, tag)

    hourly_df = hourly_counts(
        read_stream(spark, source, "raw_market_orders", files_per_batch)
    )
    run_stream(hourly_df, store, HOURLY_MONITOR, write_batch, interval, "complete")
    return store.read(HOURLY_MONITOR)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. New rows are identified by the batch timestamp, which stays
    the same when a batch is replayed.
    """
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*stream_df.columns)
        .agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
        .drop("is_new")
    )


def hourly_counts(raw_orders: DataFrame) -> DataFrame:
    """Compute the row count, defect counts and latest order time per purchase hour.

    Rows with a null purchase timestamp form their own group.
    """
    orders_df = raw_orders.selectExpr(
        "order_id",
        "customer_id",
        f"{trim_lower('order_status')} AS order_status",
        "order_purchase_timestamp AS ordered_at",
    )
    defect_exprs = defect_count_exprs(
        "null_order_ids", "null_customers", "invalid_statuses"
    )
    return orders_df.groupBy(*aliased_columns(hour_start=hour_start("ordered_at"))).agg(
        *aliased_columns(
            row_count="count(*)", **defect_exprs, latest_order_at="max(ordered_at)"
        )
    )
