"""Incrementally update warehouse tables from landed files, without duplicates or full rebuilds.

Only changed rows are written, as upserts that are merged on read with one join. To keep that join
small, a table is compacted after ``COMPACT_AFTER_WRITES`` writes.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import merges
from tillworks.operators.marts import ReportThresholds
from tillworks.operators.merges import ORDERS, REPORT_FEEDS
from tillworks.plans.archive import replayed_landing
from tillworks.plans.catalog import REPORT, Catalog, get_raw_versions
from tillworks.plans.ingestion import load_files, load_new_files
from tillworks.plans.models import stage_model, rebuild_report, rpt_market_orders
from tillworks.sources.landing import list_landing_folder
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import Warehouse

COMPACT_AFTER_WRITES = 16


def merge_orders(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert landed order files into the raw orders, so a re-sent order replaces earlier versions.

    Returns the merged table with each row's ``change_kind``. Files are audited and quarantined as
    in any other load, and merging the same files again leaves the orders unchanged.
    """
    store = Warehouse(spark, warehouse, source).rooted()
    store.create(ORDERS)
    _compact_orders(store)
    previous_orders = store.read(ORDERS)
    previous_version = store.version(ORDERS)
    load_files(store, list_landing_folder(spark, landing, [ORDERS]), {ORDERS: "upsert"})
    changes = store.read_since(ORDERS, previous_version)
    return merges.with_change_kinds(
        store.read(ORDERS), previous_orders, changes, "order_id"
    )


def refresh_report(
    spark: SparkSession, landing: str, warehouse: str, source: str | None = None
) -> DataFrame:
    """Load new files from a landing folder, upserting orders, and update the wide order table.

    An interrupted refresh is safe to rerun.
    """
    store = Warehouse(spark, warehouse, source)
    for feed in REPORT_FEEDS:
        store.create(feed)
    if not store.exists(REPORT):
        rpt_market_orders(spark, source, warehouse)
    modes = dict.fromkeys(REPORT_FEEDS, "append") | {ORDERS: "upsert"}
    load_new_files(store, list_landing_folder(spark, landing, REPORT_FEEDS), modes)
    _compact_orders(store)
    return update_report(spark, warehouse, source)


def update_report(
    spark: SparkSession, warehouse: str, source: str | None = None
) -> DataFrame:
    """Update the wide order table with the rows loaded by any job since its last write.

    The result matches a full rebuild with the table's recorded thresholds. Only changed orders are
    written, unless a raw table was overwritten or the table is due for compaction.
    """
    catalog = Catalog(spark, source, warehouse)
    store = catalog.store
    metadata = store.notes(REPORT)
    current_versions = get_raw_versions(store, REPORT)
    applied_versions = metadata.get("versions", {})
    thresholds = ReportThresholds(**metadata.get("parameters", {}))
    if applied_versions == current_versions:
        return store.read(REPORT)
    increments = {
        feed: store.read_since(feed, version)
        for feed, version in applied_versions.items()
    }
    has_all_increments = increments and all(
        df is not None for df in increments.values()
    )
    if (
        not has_all_increments
        or store.writes_since_overwrite(REPORT) >= COMPACT_AFTER_WRITES
    ):
        return rebuild_report(catalog, thresholds)
    raw_tables = {feed: store.read(feed) for feed in REPORT_FEEDS}
    with ScratchSpace(spark) as scratch:
        changes = merges.compute_report_changes(
            store.read(REPORT), increments, raw_tables, scratch.save, thresholds
        )
        store.publish(
            stage_model(store, REPORT, changes, current_versions, thresholds._asdict()),
            "upsert",
        )
    return store.read(REPORT)


def market_orders_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the archived order files into the marketplace's raw orders."""
    with replayed_landing(spark, source, [ORDERS]) as landing:
        return merge_orders(spark, landing, warehouse, source)


def rpt_incremental_refresh(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally refresh the wide order table from the archived files."""
    with replayed_landing(spark, source, REPORT_FEEDS, new_to=warehouse) as landing:
        return refresh_report(spark, landing, Warehouse(spark, warehouse).root, source)


def _compact_orders(store: Warehouse) -> None:
    if store.writes_since_overwrite(ORDERS) >= COMPACT_AFTER_WRITES:
        store.overwrite(ORDERS, store.read(ORDERS))
