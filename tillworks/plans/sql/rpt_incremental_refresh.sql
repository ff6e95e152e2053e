-- raw_market_orders becomes SELECT * EXCLUDE (change_kind) FROM market_orders_upsert
-- raw_market_customers becomes FROM raw_market_customers UNION ALL FROM load_market_customers
-- raw_market_order_items becomes FROM raw_market_order_items UNION ALL FROM load_market_order_items
-- raw_market_order_payments becomes FROM raw_market_order_payments UNION ALL FROM load_market_order_payments
-- raw_market_products becomes FROM raw_market_products UNION ALL FROM load_market_products
-- raw_market_category_translation becomes FROM raw_market_category_translation UNION ALL FROM load_category_translation
SELECT * FROM rpt_market_orders
