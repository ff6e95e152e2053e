SELECT count(*) AS total_orders,
       sum(total_order_value * is_delivered::INT)::DECIMAL(28, 2) AS total_revenue,
       round(100 * sum(total_order_value) FILTER (is_delivered)
             / count(*) FILTER (is_delivered)) / 100 AS avg_order_value,
       round(10 * sum(days_to_deliver) FILTER (is_delivered)
             / count(days_to_deliver) FILTER (is_delivered)) / 10 AS avg_delivery_days,
       round(1000 * count(*) FILTER (is_delivered) / nullif(count(*), 0)) / 10 AS delivery_rate,
       round(1000 * count(*) FILTER (customer_segment IN ('Repeat', 'Loyal'))
             / nullif(count(*), 0)) / 10 AS retention_rate
FROM rpt_market_orders
