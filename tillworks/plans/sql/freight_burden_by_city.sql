SELECT customer_state, customer_city, count(*) AS orders,
       sum(total_order_value)::DECIMAL(28, 2) AS revenue,
       round(100 * sum(freight_pct_of_order) / count(freight_pct_of_order)) / 100
           AS avg_freight_pct,
       (DATE '2025-01-01' - max(ordered_at)::DATE)::INT AS days_since_last_order
FROM rpt_market_orders
WHERE order_year = 2024
GROUP BY ALL
