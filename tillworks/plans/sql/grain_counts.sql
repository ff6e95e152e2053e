WITH counts(table_name, table_group, grain_column, grain_count) AS (
    SELECT 'raw_market_orders', 'raw', 'order_id', count(order_id) FROM raw_market_orders
    UNION ALL SELECT 'raw_market_order_items', 'raw', 'order_id', count(order_id)
              FROM raw_market_order_items
    UNION ALL SELECT 'raw_market_order_payments', 'raw', 'order_id', count(order_id)
              FROM raw_market_order_payments
    UNION ALL SELECT 'raw_market_customers', 'raw', 'customer_id', count(customer_id)
              FROM raw_market_customers
    UNION ALL SELECT 'raw_market_products', 'raw', 'product_id', count(product_id)
              FROM raw_market_products
    UNION ALL SELECT 'raw_market_sellers', 'raw', 'seller_id', count(seller_id)
              FROM raw_market_sellers
    UNION ALL SELECT 'fct_market_orders', 'prod', 'order_id', count(order_id) FROM fct_market_orders
    UNION ALL SELECT 'rpt_market_orders', 'prod', 'order_id', count(order_id) FROM rpt_market_orders
    UNION ALL SELECT 'dim_market_customers', 'prod', 'customer_unique_id', count(customer_unique_id)
              FROM dim_market_customers
    UNION ALL SELECT 'dim_market_products', 'prod', 'product_id', count(product_id)
              FROM dim_market_products
    UNION ALL SELECT 'dim_market_sellers', 'prod', 'seller_id', count(seller_id)
              FROM dim_market_sellers
)
SELECT *, (sum(grain_count) OVER (PARTITION BY table_group))::BIGINT AS group_total FROM counts
