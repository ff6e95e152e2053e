WITH relationships(n, child_table, key_column) AS (VALUES
    (1, 'raw_orders', 'customer_id'),
    (2, 'raw_market_orders', 'customer_id'),
    (3, 'raw_market_order_items', 'order_id'),
    (4, 'raw_market_order_items', 'product_id'),
    (5, 'raw_market_order_items', 'seller_id'),
    (6, 'raw_market_order_payments', 'order_id'),
    (7, 'raw_market_products', 'product_category_name')
), children(n, key) AS (
    SELECT 1, customer_id FROM raw_orders
    UNION ALL SELECT 2, customer_id FROM raw_market_orders
    UNION ALL SELECT 3, order_id FROM raw_market_order_items
    UNION ALL SELECT 4, product_id FROM raw_market_order_items
    UNION ALL SELECT 5, seller_id FROM raw_market_order_items
    UNION ALL SELECT 6, order_id FROM raw_market_order_payments
    UNION ALL SELECT 7, product_category_name FROM raw_market_products
), parents(n, key) AS (
    SELECT 1, customer_id FROM raw_customers
    UNION SELECT 2, customer_id FROM raw_market_customers
    UNION SELECT unnest([3, 6]), order_id FROM raw_market_orders
    UNION SELECT 4, product_id FROM raw_market_products
    UNION SELECT 5, seller_id FROM raw_market_sellers
    UNION SELECT 7, product_category_name FROM raw_market_category_translation
)
SELECT child_table, key_column,
       count(c.n) AS child_rows,
       count(c.n) - count(c.key) AS null_keys,
       count(c.key) - count(p.key) AS orphan_rows,
       count(DISTINCT c.key) - count(DISTINCT p.key) AS orphan_keys
FROM relationships r
LEFT JOIN children c ON c.n = r.n
LEFT JOIN parents p ON p.n = c.n AND p.key = c.key
GROUP BY ALL
