"""Analytical queries on the marketplace's buyers, deliveries, categories and sellers."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import insights, opportunities, sketches, trends
from tillworks.operators.identity import resolve_identities
from tillworks.plans.catalog import REPORT, Catalog, open_table
from tillworks.sources.storage import ScratchSpace


def segment_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank customer segments by revenue."""
    return _run_insight("segment_revenue", spark, source, warehouse)


def fastest_states(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the ten states with the shortest average delivery time."""
    return _run_insight("fastest_states", spark, source, warehouse)


def slowest_states(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the ten states with the longest average delivery time."""
    return insights.slowest_states(open_table(REPORT, spark, source, warehouse))


def value_by_delivery_speed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the average value of delivered orders per delivery speed tier."""
    return _run_insight("value_by_delivery_speed", spark, source, warehouse)


def busiest_weekdays(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank the days of the week by order count, highest first."""
    return _run_insight("busiest_weekdays", spark, source, warehouse)


def payment_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank payment types by revenue."""
    return _run_insight("payment_revenue", spark, source, warehouse)


def repeat_revenue_share(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the share of revenue from repeat buyers versus one-time buyers."""
    return insights.repeat_revenue_share(open_table(REPORT, spark, source, warehouse))


def cohort_retention(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return monthly buyer retention for each first-order month cohort."""
    return trends.compute_cohort_retention(open_table(REPORT, spark, source, warehouse))


def category_growth(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return monthly revenue, rank and year-on-year growth per category."""
    return trends.compute_category_growth(open_table(REPORT, spark, source, warehouse))


def payment_method_trend(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the payment method mix and instalment usage per month."""
    catalog = Catalog(spark, source, warehouse)
    return trends.compute_payment_method_trend(
        catalog["fct_market_orders"], catalog["dim_market_payments"]
    )


def seller_delivery_scorecard(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return volume, revenue, delivery time and late orders for each seller with sales."""
    catalog = Catalog(spark, source, warehouse)
    return trends.build_seller_delivery_scorecard(
        catalog["stg_market_orders"],
        catalog["stg_market_order_items"],
        catalog["dim_market_sellers"],
    )


def revenue_change_drivers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Split monthly revenue change into volume and value effects by segment, state and category."""
    return opportunities.compute_revenue_change_drivers(
        open_table(REPORT, spark, source, warehouse)
    )


def delivery_stage_times(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Break down delivery time per route into approval, seller handling and transit."""
    catalog = Catalog(spark, source, warehouse)
    return opportunities.compute_delivery_stage_times(
        catalog[REPORT],
        catalog["stg_market_order_items"],
        catalog["dim_market_sellers"],
    )


def cross_sell_pairs(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    min_baskets: int = opportunities.MIN_BASKETS,
) -> DataFrame:
    """Write the product pairs that are bought together, with their lift."""
    catalog = Catalog(spark, source, warehouse)
    orders = catalog["stg_market_orders"]
    items = catalog["stg_market_order_items"]
    with ScratchSpace(spark) as scratch:
        pairs = opportunities.find_cross_sell_pairs(
            orders, items, scratch.save, min_baskets
        )
        return catalog.store.overwrite("cross_sell_pairs", pairs)


def approx_active_buyers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return approximate distinct buyer counts per state and year, with totals."""
    return sketches.active_buyers(open_table(REPORT, spark, source, warehouse))


def approx_order_quantiles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of order value and delivery days per state."""
    return sketches.order_quantiles(open_table(REPORT, spark, source, warehouse))


def approx_frequent_products_sellers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find heavy-hitter products and sellers whose share of sales is a concentration risk."""
    items = open_table("stg_market_order_items", spark, source, warehouse)
    return sketches.frequent_products_sellers(items)


def customer_identity_groups(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write identity groups of shop accounts linked transitively by shared email addresses."""
    catalog = Catalog(spark, source, warehouse)
    with ScratchSpace(spark) as scratch:
        groups = resolve_identities(
            catalog["stg_customers"], catalog["stg_orders"], scratch.save
        )
        return catalog.store.overwrite("customer_identity_groups", groups)


def _run_insight(
    name: str, spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    return insights.compute_insight(
        open_table(REPORT, spark, source, warehouse), insights.INSIGHTS[name]
    )
