WITH measured(table_name, min_rows, max_rows, max_hours, grain_count, newest) AS (
    SELECT 'rpt_market_orders', 90000, 250000, 24, count(order_id), max(ordered_at)
    FROM rpt_market_orders
    UNION ALL SELECT 'raw_market_orders', 1, NULL, 6, count(order_id), max(order_purchase_timestamp)
              FROM raw_market_orders
    UNION ALL SELECT 'raw_market_order_payments', 1, 100000, NULL, count(order_id), NULL
              FROM raw_market_order_payments
    UNION ALL SELECT 'dim_market_customers', 1000, NULL, NULL, count(customer_unique_id), NULL
              FROM dim_market_customers
    UNION ALL SELECT 'dim_market_returns', 1, NULL, NULL, 0, NULL
)
SELECT table_name, min_rows::BIGINT AS min_rows, max_rows::BIGINT AS max_rows, grain_count,
       grain_count BETWEEN min_rows AND coalesce(max_rows, grain_count) AS rows_ok,
       floor(date_diff('microsecond', newest, TIMESTAMP '2025-01-01 07:00:00') / 1e6)::BIGINT
           AS age_seconds,
       CASE WHEN max_hours IS NOT NULL THEN coalesce(age_seconds <= max_hours * 3600, false) END
           AS fresh_ok
FROM measured
