SELECT 'stg_orders' AS model_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM stg_orders
UNION ALL SELECT 'stg_customers', count(*), count(DISTINCT customer_id) FROM stg_customers
UNION ALL SELECT 'fct_orders', count(*), count(DISTINCT order_id) FROM fct_orders
UNION ALL SELECT 'stg_market_orders', count(*), count(DISTINCT order_id) FROM stg_market_orders
UNION ALL SELECT 'stg_market_customers', count(*), count(DISTINCT customer_id)
          FROM stg_market_customers
UNION ALL SELECT 'stg_market_order_items', count(*), count(DISTINCT order_id)
          FROM stg_market_order_items
UNION ALL SELECT 'stg_market_order_payments', count(*), count(DISTINCT order_id)
          FROM stg_market_order_payments
UNION ALL SELECT 'stg_market_products', count(*), count(DISTINCT product_id)
          FROM stg_market_products
UNION ALL SELECT 'stg_market_sellers', count(*), count(DISTINCT seller_id) FROM stg_market_sellers
UNION ALL SELECT 'fct_market_orders', count(*), count(DISTINCT order_id) FROM fct_market_orders
UNION ALL SELECT 'dim_market_customers', count(*), count(DISTINCT customer_unique_id)
          FROM dim_market_customers
UNION ALL SELECT 'dim_market_products', count(*), count(DISTINCT product_id)
          FROM dim_market_products
UNION ALL SELECT 'dim_market_sellers', count(*), count(DISTINCT seller_id) FROM dim_market_sellers
UNION ALL SELECT 'dim_market_payments', count(*), count(DISTINCT order_id) FROM dim_market_payments
UNION ALL SELECT 'rpt_market_orders', count(*), count(DISTINCT order_id) FROM rpt_market_orders
