-- Each table contributes one extra row without content, so that an empty table is still listed.
WITH all_rows(table_name, key, content) AS (
    SELECT 'raw_orders', order_id::TEXT, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_customers', customer_id, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_market_orders', order_id, to_json(t) FROM raw_market_orders t
    UNION ALL SELECT 'raw_market_customers', customer_id, to_json(t) FROM raw_market_customers t
    UNION ALL SELECT 'raw_market_order_items', order_item_id || '/' || order_id, to_json(t)
              FROM raw_market_order_items t
    UNION ALL SELECT 'raw_market_order_payments', payment_sequential || '/' || order_id, to_json(t)
              FROM raw_market_order_payments t
    UNION ALL SELECT 'raw_market_products', product_id, to_json(t) FROM raw_market_products t
    UNION ALL SELECT 'raw_market_sellers', seller_id, to_json(t) FROM raw_market_sellers t
    UNION ALL SELECT 'raw_market_category_translation', product_category_name, to_json(t)
              FROM raw_market_category_translation t
    UNION ALL SELECT unnest(['raw_orders', 'raw_customers', 'raw_market_orders',
                             'raw_market_customers', 'raw_market_order_items',
                             'raw_market_order_payments', 'raw_market_products',
                             'raw_market_sellers', 'raw_market_category_translation']), NULL, NULL
), keys AS (
    SELECT table_name, key, count(content) AS n, count(DISTINCT content) AS versions
    FROM all_rows
    GROUP BY ALL
)
SELECT table_name,
       sum(n)::BIGINT AS row_count,
       sum(if(key IS NULL, n, 0))::BIGINT AS null_key_rows,
       count(key) AS distinct_keys,
       sum(if(key IS NULL, 0, n - versions))::BIGINT AS exact_copies,
       count(key) FILTER (versions > 1) AS conflicting_keys,
       max(if(key IS NULL, 0, n)) AS max_rows_per_key
FROM keys
GROUP BY ALL
