"""Load and validate the files archived line by line in the source's ``landing_lines`` table.

Each load replays the files into a landing folder, then runs the standard ingestion on them.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import is_in, aliased_columns
from tillworks.operators import records
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_join
from tillworks.plans.bookkeeping import log_activity, utc_now
from tillworks.plans.ingestion import AUDIT, ingest, count_table_rows
from tillworks.sources.landing import write_landing_folder
from tillworks.sources.schemas import ACTIVITY_LOG, LANDING_LINES, MARKET_TABLES
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import WriteMode, Warehouse

REJECTED_LINES = "rejected_lines"


@contextmanager
def replayed_landing(
    spark: SparkSession,
    source: str,
    feeds: Collection[str] | None = None,
    new_to: str | None = None,
) -> Iterator[str]:
    """Yield a temporary landing folder containing the files archived in ``landing_lines``.

    Replayed files look like new arrivals, so files already in the audit table of the ``new_to``
    warehouse are skipped, matching on feed and file name.
    """
    store = Warehouse(spark, new_to, source)
    lines = store.read(LANDING_LINES)
    if store.exists(AUDIT):
        lines = lookup_join(
            lines, store.read(AUDIT).select(*records.FILE_KEY), records.FILE_KEY, "anti"
        )
    with ScratchSpace(spark) as scratch:
        landing = scratch.new_path()
        write_landing_folder(
            lines.filter(is_in("feed", feeds)) if feeds else lines, landing
        )
        yield landing


def ingestion_run(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all archived files into the nine raw tables and audit each file."""
    with replayed_landing(spark, source) as landing:
        return ingest(spark, landing, warehouse)


def load_rejected_lines(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Validate all archived records and quarantine invalid ones with their rejection reason."""
    store = Warehouse(spark, warehouse, source)
    return store.overwrite(
        REJECTED_LINES, records.get_rejected_lines(store.read(LANDING_LINES))
    )


def log_rejected_lines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Log a warning for each rejected archived record and return the full activity log."""
    store = Warehouse(spark, warehouse, source)
    findings = records.get_rejected_lines(store.read(LANDING_LINES)).selectExpr(
        "'warning' AS status", "concat(reason, ' ', line_text) AS summary"
    )
    log_activity(store, "quality", findings, run_time or utc_now())
    return store.read(ACTIVITY_LOG).drop("log_id")


def ingestion_rerun(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a reload and return row counts after an append, a second append and an overwrite.

    Runs on working copies of the marketplace's raw tables to show the effect of each write
    mode.
    """
    store = Warehouse(spark, source=source)
    modes_by_column: Mapping[str, WriteMode] = {
        "rows_after_load": "append",
        "rows_after_rerun": "append",
        "rows_after_overwrite": "overwrite",
    }
    counts = [count_table_rows(store, MARKET_TABLES, "rows_before")]
    with replayed_landing(spark, source, MARKET_TABLES) as landing:
        for column, mode in modes_by_column.items():
            ingest(spark, landing, store.root, source, mode, MARKET_TABLES)
            counts.append(count_table_rows(store, MARKET_TABLES, column))
    agg_exprs = {
        column: f"max({column})" for column in ("rows_before", *modes_by_column)
    }
    return union_all(counts).groupBy("table_name").agg(*aliased_columns(**agg_exprs))


def load_shop_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the shop's archived order exports and return the raw table."""
    return _load_feed("raw_orders", spark, source, warehouse)


def load_shop_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the shop's archived customer exports and return the raw table."""
    return _load_feed("raw_customers", spark, source, warehouse)


def load_market_orders(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived marketplace order files and return the raw table."""
    return _load_feed("raw_market_orders", spark, source, warehouse)


def load_market_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived marketplace customer files and return the raw table."""
    return _load_feed("raw_market_customers", spark, source, warehouse)


def load_market_order_items(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived order item files and return the raw table."""
    return _load_feed("raw_market_order_items", spark, source, warehouse)


def load_market_order_payments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived payment files and return the raw table."""
    return _load_feed("raw_market_order_payments", spark, source, warehouse)


def load_market_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived product files and return the raw table."""
    return _load_feed("raw_market_products", spark, source, warehouse)


def load_market_sellers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived seller files and return the raw table."""
    return _load_feed("raw_market_sellers", spark, source, warehouse)


def load_category_translation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the archived category translation files and return the raw table."""
    return _load_feed("raw_market_category_translation", spark, source, warehouse)


def _load_feed(
    feed: str, spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    store = Warehouse(spark, warehouse)
    with replayed_landing(spark, source, [feed]) as landing:
        ingest(spark, landing, store.root, feeds=[feed])
    return store.read(feed)
