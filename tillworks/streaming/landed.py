"""Streaming ingestion of landed CSV lines. Unlike in batch, a bad record does not fail its file."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import literal
from tillworks.operators import records
from tillworks.operators.merges import (
    ITEMS,
    ORDERS,
    merge_order_status,
    build_order_status_updates,
)
from tillworks.sources.schemas import LANDING_LINES
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import FILES_PER_BATCH, read_stream, run_stream

STREAMED_ITEMS = "streamed_order_items"
REJECTED_ITEMS = "streamed_order_items_rejected"
ORDER_STATUS = "order_status"

COMPACT_AFTER_BATCHES = 32


def stream_load_order_items(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Load each landed order item record exactly once, and quarantine invalid records."""
    store = Warehouse(spark, warehouse).rooted()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df.persist()
        try:
            tables = {
                REJECTED_ITEMS: batch_df.filter("reason IS NOT NULL"),
                STREAMED_ITEMS: records.parse_records(
                    batch_df.filter("reason IS NULL"), ITEMS
                ),
            }
            store.publish_all(store.draft_all(tables).values(), "append", tag)
        finally:
            batch_df.unpersist()
        for table in tables:
            store.merge_appends(table)

    validated_df = _read_validated_lines(spark, source, ITEMS, files_per_batch)
    run_stream(validated_df, store, STREAMED_ITEMS, write_batch, interval)
    return store.read(STREAMED_ITEMS)


def stream_order_status_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> DataFrame:
    """Upsert each order's status from new and re-sent records, which may arrive out of order.

    Each batch appends only the orders it contains, and ``current_order_status`` merges them with
    earlier batches on read. The whole table is compacted every ``compact_after`` batches.
    """
    store = Warehouse(spark, warehouse).rooted()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        store.append(ORDER_STATUS, merge_order_status(batch_df), tag)
        if store.writes_since_overwrite(ORDER_STATUS) >= compact_after:
            store.overwrite(ORDER_STATUS, merge_order_status(store.read(ORDER_STATUS)))

    valid_df = _read_validated_lines(spark, source, ORDERS, files_per_batch).filter(
        "reason IS NULL"
    )
    updates_df = build_order_status_updates(records.parse_records(valid_df, ORDERS))
    run_stream(updates_df, store, ORDER_STATUS, write_batch, interval)
    return current_order_status(store)


def current_order_status(store: Warehouse) -> DataFrame:
    """Return the most recently landed record for each order, with its version count."""
    return merge_order_status(store.read(ORDER_STATUS)).drop("line_no")


def _read_validated_lines(
    spark: SparkSession, source: str, feed: str, files_per_batch: int
) -> DataFrame:
    lines_df = read_stream(spark, source, LANDING_LINES, files_per_batch)
    return records.validate_lines(lines_df.filter(f"feed = {literal(feed)}"))
