"""Incremental merges of newly landed records into stored tables, without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import aliased_columns
from tillworks.functions.text import trim_lower
from tillworks.operators import marts, staging
from tillworks.operators.frames import Save, union_all
from tillworks.operators.joins import lookup_join
from tillworks.operators.marts import BUYER_KEY, ReportThresholds

ORDERS = "raw_market_orders"
CUSTOMERS = "raw_market_customers"
ITEMS = "raw_market_order_items"
PAYMENTS = "raw_market_order_payments"
PRODUCTS = "raw_market_products"
TRANSLATION = "raw_market_category_translation"

REPORT_FEEDS = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, PRODUCTS, TRANSLATION)

RawTables = Mapping[str, DataFrame]


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each non-null ``key``, by file name and then line number."""
    value_columns = [
        c for c in records.columns if c not in (key, "file_name", "line_no")
    ]
    return (
        records.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *aliased_columns(
                latest=f"max(struct(file_name, line_no, {', '.join(value_columns)}))"
            )
        )
        .selectExpr(key, *(f"latest.{column} AS {column}" for column in value_columns))
    )


def with_change_kinds(
    after: DataFrame, before: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Add ``change_kind`` (``kept``, ``updated`` or ``inserted``) to each row of a merged table."""
    existing_keys = _semi_join(before.select(key), key, changes).selectExpr(
        key, "true AS was_stored"
    )
    change_kinds = (
        union_all([changes.select(key), existing_keys])
        .groupBy(key)
        .agg(
            *aliased_columns(
                change_kind="if(bool_or(was_stored), 'updated', 'inserted')"
            )
        )
    )
    return lookup_join(after, change_kinds, key).fillna("kept", "change_kind")


def build_order_status_updates(order_records: DataFrame) -> DataFrame:
    """Convert landed order records to the order status schema, counting each as one version."""
    return order_records.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        f"{trim_lower('order_status')} AS order_status",
        "order_purchase_timestamp AS ordered_at",
        "order_delivered_customer_date AS delivered_at",
        "file_name",
        "line_no",
        "1L AS versions",
    )


def merge_order_status(updates: DataFrame) -> DataFrame:
    """Return the latest record and the version count for each order.

    The merge is associative and commutative, so batches can be combined in any grouping or order.
    """
    latest = "max(struct(file_name, line_no, order_status, ordered_at, delivered_at))"
    merged = updates.groupBy("order_id").agg(
        *aliased_columns(latest=latest, versions="sum(versions)")
    )
    return merged.select("order_id", "latest.*", "versions").selectExpr(
        *updates.columns
    )


def compute_report_changes(
    report: DataFrame,
    landed: RawTables,
    raw: RawTables,
    save: Save,
    thresholds: ReportThresholds = ReportThresholds(),
) -> DataFrame:
    """Return all report rows for orders affected by ``landed``, matching a rebuild from ``raw``.

    ``report`` was built before ``landed`` arrived. Directly affected orders are recomputed. Their
    buyers' other orders are read from the report, and included only if their segment changes. Key
    sets are materialized so that Spark knows their size and can broadcast the small ones.
    """
    affected_ids = save(_find_affected_order_ids(landed, raw))
    rebuilt = save(_rebuild_report_rows(affected_ids, raw, save, thresholds))
    order_buyers = report.select("order_id", BUYER_KEY, "customer_segment")
    affected_buyers = save(
        _union_keys(
            BUYER_KEY, _semi_join(order_buyers, "order_id", affected_ids), rebuilt
        ).distinct()
    )
    other_orders = save(
        lookup_join(
            _semi_join(order_buyers, BUYER_KEY, affected_buyers),
            affected_ids,
            "order_id",
            "anti",
        )
    )

    segments = marts.compute_buyer_segments(
        union_all([other_orders, rebuilt]), thresholds
    )
    segments = segments.withColumnRenamed("customer_segment", "new_segment")
    resegmented = save(
        lookup_join(other_orders, segments, BUYER_KEY).filter(
            "customer_segment <> new_segment"
        )
    )
    changed = _semi_join(report, "order_id", resegmented).unionByName(rebuilt)
    return (
        lookup_join(changed, segments, BUYER_KEY)
        .withColumn("customer_segment", F.coalesce("new_segment", "customer_segment"))
        .drop("new_segment")
    )


def _find_affected_order_ids(landed: RawTables, raw: RawTables) -> DataFrame:
    """Return the IDs of orders whose report columns may be directly affected by the landed rows."""
    retranslated_products = _semi_join(
        raw[PRODUCTS], "product_category_name", landed[TRANSLATION]
    )
    return _union_keys(
        "order_id",
        landed[ORDERS],
        landed[ITEMS],
        landed[PAYMENTS],
        _semi_join(raw[ORDERS], "customer_id", landed[CUSTOMERS]),
        _semi_join(raw[ITEMS], "product_id", landed[PRODUCTS], retranslated_products),
    ).distinct()


def _rebuild_report_rows(
    order_ids: DataFrame, raw: RawTables, save: Save, thresholds: ReportThresholds
) -> DataFrame:
    """Rebuild the report rows for ``order_ids``, leaving ``customer_segment`` null."""
    orders, items, payments = (
        _semi_join(raw[table], "order_id", order_ids)
        for table in (ORDERS, ITEMS, PAYMENTS)
    )
    orders, items = save(orders), save(items)
    customers = staging.stg_market_customers(
        _semi_join(raw[CUSTOMERS], "customer_id", orders)
    )
    orders_with_accounts = marts.with_accounts(
        staging.stg_market_orders(orders), customers
    )
    products = _semi_join(raw[PRODUCTS], "product_id", items)
    return marts.report_rows(
        orders_with_accounts.selectExpr("*", "string(NULL) AS customer_segment"),
        staging.stg_market_order_items(items),
        staging.stg_market_order_payments(payments),
        marts.dim_market_products(
            staging.stg_market_products(products, raw[TRANSLATION])
        ),
        thresholds,
    )


def _union_keys(key: str, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(key) for df in dfs)


def _semi_join(df: DataFrame, key: str, *other_dfs: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in any of ``other_dfs``."""
    return lookup_join(df, _union_keys(key, *other_dfs).distinct(), key, "semi")
