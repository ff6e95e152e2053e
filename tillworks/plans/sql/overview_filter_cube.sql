SELECT order_year, customer_segment, customer_state, primary_category,
       count(*) AS total_orders,
       sum(total_order_value * is_delivered::INT)::DECIMAL(28, 2) AS total_revenue,
       round(100 * sum(total_order_value) FILTER (is_delivered)
             / count(*) FILTER (is_delivered)) / 100 AS avg_order_value,
       round(10 * sum(days_to_deliver) FILTER (is_delivered)
             / count(days_to_deliver) FILTER (is_delivered)) / 10 AS avg_delivery_days,
       round(1000 * count(*) FILTER (is_delivered) / count(*)) / 10 AS delivery_rate,
       round(1000 * count(*) FILTER (customer_segment IN ('Repeat', 'Loyal')) / count(*)) / 10
           AS retention_rate
FROM rpt_market_orders
GROUP BY CUBE (order_year, customer_segment, customer_state, primary_category)
HAVING count(*) > 0
   AND (order_year IS NULL)::INT = grouping(order_year)
   AND (customer_segment IS NULL)::INT = grouping(customer_segment)
   AND (customer_state IS NULL)::INT = grouping(customer_state)
   AND (primary_category IS NULL)::INT = grouping(primary_category)
