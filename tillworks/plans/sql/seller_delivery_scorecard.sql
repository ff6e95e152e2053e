WITH sold AS (
    SELECT * FROM raw_market_order_items SEMI JOIN stg_market_orders USING (order_id)
    WHERE seller_id IS NOT NULL
), volumes AS (
    SELECT seller_id, count(*) AS item_count,
           (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(28, 2) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM sold
    GROUP BY ALL
), deliveries AS (
    SELECT order_id, max(days_to_deliver) AS days, min(days_early_or_late) < 0 AS late
    FROM stg_market_orders
    WHERE is_delivered AND days_to_deliver IS NOT NULL
    GROUP BY ALL
), service AS (
    SELECT seller_id, count(days) AS delivered_orders, count(*) FILTER (late) AS late_orders,
           round(10 * sum(days) / count(days)) / 10 AS avg_days
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) LEFT JOIN deliveries USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_state, item_count, revenue, orders, delivered_orders, late_orders, avg_days
FROM volumes JOIN service USING (seller_id) LEFT JOIN dim_market_sellers USING (seller_id)
