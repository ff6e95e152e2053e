"""Queries for the marketplace and shop dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import business, shop
from tillworks.operators.business import Slice
from tillworks.plans.catalog import REPORT, SHOP_FACT, Catalog, open_table

ALL = "all"


def build_slice(period: str | int, segment: str, state: str, category: str) -> Slice:
    """Build a slice from the four dashboard filters; ``all`` disables a filter."""
    year = None if period == ALL else int(period)
    return Slice(
        year, *(None if value == ALL else value for value in (segment, state, category))
    )


def business_overview(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute and write the marketplace dashboard's eight panels over all orders."""
    catalog = Catalog(spark, source, warehouse)
    return catalog.store.overwrite(
        "business_overview", business.business_overview(catalog[REPORT])
    )


def filtered_overview(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    period: str | int = ALL,
    segment: str = ALL,
    state: str = ALL,
    category: str = ALL,
) -> DataFrame:
    """Return the eight panels for a year, segment, state and category; ``all`` disables a filter."""
    selected_slice = build_slice(period, segment, state, category)
    return business.business_overview(
        open_table(REPORT, spark, source, warehouse), selected_slice
    )


def overview_filter_cube(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the KPIs for every combination of the four dashboard filters."""
    catalog = Catalog(spark, source, warehouse)
    return catalog.store.overwrite(
        "overview_filter_cube", business.filter_cube(catalog[REPORT])
    )


def business_kpis(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the marketplace KPIs."""
    return business.compute_business_kpis(open_table(REPORT, spark, source, warehouse))


def revenue_trend(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return marketplace order count and revenue per month."""
    return business.compute_revenue_trend(open_table(REPORT, spark, source, warehouse))


def segment_breakdown(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return order count and revenue per customer segment."""
    return business.compute_segment_breakdown(
        open_table(REPORT, spark, source, warehouse)
    )


def state_ranking(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    limit: int = business.TOP_STATES,
) -> DataFrame:
    """Return the top states by revenue."""
    return business.rank_states_by_revenue(
        open_table(REPORT, spark, source, warehouse), limit
    )


def delivery_tiers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per delivery speed tier."""
    return business.count_orders_by_delivery_tier(
        open_table(REPORT, spark, source, warehouse)
    )


def payment_share(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return order count, revenue and share of orders per primary payment type."""
    return business.compute_payment_share(open_table(REPORT, spark, source, warehouse))


def top_categories(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    limit: int = business.TOP_CATEGORIES,
) -> DataFrame:
    """Return the top product categories by revenue."""
    return business.rank_categories_by_revenue(
        open_table(REPORT, spark, source, warehouse), limit
    )


def orders_by_weekday(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count orders per day of the week."""
    return business.count_orders_by_weekday(
        open_table(REPORT, spark, source, warehouse)
    )


def shop_dashboard(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the shop dashboard's three detail tables and return its summary metrics."""
    catalog = Catalog(spark, source, warehouse)
    # The listing has every column that the other panels need, so the fact table is read once.
    listing = catalog.store.draft(
        "order_listing", shop.order_listing(catalog[SHOP_FACT])
    )
    panels = catalog.store.overwrite_all(
        {
            "shop_headline": shop.build_shop_summary(
                catalog["raw_orders"], listing.rows
            ),
            "revenue_by_status": shop.revenue_by_status(listing.rows),
            "daily_revenue": shop.daily_revenue(listing.rows),
        }
    )
    catalog.store.publish(listing)
    return panels["shop_headline"]


def raw_order_count(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the shop orders in the raw table."""
    return shop.raw_order_count(open_table("raw_orders", spark, source, warehouse))


def order_kpis(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the shop's total, completed and cancelled order counts, and completed revenue."""
    return shop.compute_order_kpis(
        Catalog(spark, source, warehouse).shop_fact_for_counting()
    )


def orders_issue_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count shop orders with a missing ID or customer, a negative amount or an invalid status."""
    return shop.count_order_issues(
        Catalog(spark, source, warehouse).shop_fact_for_counting()
    )


def revenue_by_status(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return shop order count and revenue per status."""
    return shop.revenue_by_status(
        Catalog(spark, source, warehouse).shop_fact_for_counting()
    )


def daily_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return shop order count and revenue per day."""
    return shop.daily_revenue(
        Catalog(spark, source, warehouse).shop_fact_for_counting()
    )


def order_listing(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return all shop orders for the dashboard's order listing."""
    return shop.order_listing(open_table(SHOP_FACT, spark, source, warehouse))
