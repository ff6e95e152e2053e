"""Tests that streaming output is independent of batching, arrival order, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, collect_rows
from tillworks.sources.warehouse import Warehouse
from tillworks.statements import build_query
from tillworks.streaming import landed, orders

STREAMS = [
    (landed.stream_load_order_items, "landing_lines", landed.STREAMED_ITEMS, {}),
    (
        landed.stream_order_status_upsert,
        "landing_lines",
        landed.ORDER_STATUS,
        {"compact_after": 2},
    ),
    (orders.stream_fct_orders, "raw_orders", orders.STREAMED_FACT, {}),
    (orders.stream_daily_revenue, "raw_orders", orders.DAILY_REVENUE, {}),
    (orders.stream_hourly_monitor, "raw_market_orders", orders.HOURLY_MONITOR, {}),
]


def test_running_stream_accepts_late_data_and_drops_duplicates(
    spark, tmp_path, warehouse
):
    store = Warehouse(spark, warehouse)
    input_dir = tmp_path / "source" / "raw_orders.parquet"
    input_dir.mkdir(parents=True)
    current_order = (1, None, "2024-12-31 10:00:00", "completed", "1.005")
    late_order = (2, None, "2020-01-01 10:00:00", "Completed", "5")

    def write_batch_and_wait(batch_id, *rows):
        pq.write_table(make_arrow_table("raw_orders", rows), input_dir / "_upload")
        (input_dir / "_upload").rename(input_dir / f"{batch_id}.parquet")
        deadline = time.monotonic() + 120
        while not store.has_tag(orders.DAILY_REVENUE, f"batch-{batch_id}"):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        source = str(input_dir.parent)
        future = pool.submit(
            orders.stream_daily_revenue, spark, source, warehouse, 9, "1 second"
        )
        try:
            write_batch_and_wait(0, current_order, current_order)
            write_batch_and_wait(1, current_order, late_order)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    daily_revenue_df = future.result().selectExpr(
        "orders", "double(revenue)", "double(completed_revenue)"
    )
    assert collect_rows(daily_revenue_df) == {(1, 1.01, 1.01): 1, (1, 5, 0): 1}
    assert any(Path(warehouse).rglob("*.changelog")), "the state is not in RocksDB"
