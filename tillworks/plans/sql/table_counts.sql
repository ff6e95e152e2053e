SELECT 'raw_market_orders' AS table_name, count(*) AS row_count FROM raw_market_orders
UNION ALL SELECT 'raw_market_customers', count(*) FROM raw_market_customers
UNION ALL SELECT 'raw_market_order_items', count(*) FROM raw_market_order_items
UNION ALL SELECT 'raw_market_order_payments', count(*) FROM raw_market_order_payments
UNION ALL SELECT 'raw_market_products', count(*) FROM raw_market_products
UNION ALL SELECT 'raw_market_sellers', count(*) FROM raw_market_sellers
UNION ALL SELECT 'raw_market_category_translation', count(*) FROM raw_market_category_translation
UNION ALL SELECT model_name, row_count FROM build_models WHERE contains(model_name, '_market_')
