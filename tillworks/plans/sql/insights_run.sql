SELECT 'segment_revenue' AS insight, customer_segment AS item,
       (row_number() OVER (ORDER BY revenue DESC, item))::INT AS place, orders, revenue
FROM segment_revenue
UNION ALL BY NAME
SELECT 'payment_revenue' AS insight, primary_payment_type AS item,
       (row_number() OVER (ORDER BY revenue DESC, item))::INT AS place, orders, revenue
FROM payment_revenue
UNION ALL BY NAME
SELECT 'busiest_weekdays' AS insight, order_day_of_week::TEXT AS item,
       (row_number() OVER (ORDER BY orders DESC, item))::INT AS place, orders
FROM busiest_weekdays
UNION ALL BY NAME
SELECT 'fastest_states' AS insight, customer_state AS item,
       (row_number() OVER (ORDER BY avg_days, item))::INT AS place, orders, avg_days
FROM fastest_states
UNION ALL BY NAME
SELECT 'value_by_delivery_speed' AS insight, delivery_speed_tier AS item, orders, avg_value
FROM value_by_delivery_speed
