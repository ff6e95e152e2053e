SELECT 'kpis' AS panel, 'all' AS item, 1 AS place, total_orders AS orders, total_revenue AS revenue,
       avg_order_value, avg_delivery_days, delivery_rate, retention_rate
FROM business_kpis
UNION ALL BY NAME
SELECT 'revenue_trend' AS panel, month_label AS item, orders, revenue,
       (row_number() OVER (ORDER BY order_year, order_month_num))::INT AS place
FROM revenue_trend
UNION ALL BY NAME
SELECT 'segments' AS panel, customer_segment AS item, orders, revenue,
       (row_number() OVER (ORDER BY orders DESC, item))::INT AS place
FROM segment_breakdown
UNION ALL BY NAME
SELECT 'states' AS panel, customer_state AS item, place, orders, revenue, avg_delivery_days
FROM state_ranking
UNION ALL BY NAME
SELECT 'delivery' AS panel, delivery_speed_tier AS item, orders,
       (row_number() OVER (ORDER BY orders DESC, item))::INT AS place
FROM delivery_tiers
UNION ALL BY NAME
SELECT 'payments' AS panel, primary_payment_type AS item, orders, revenue,
       (row_number() OVER (ORDER BY orders DESC, item))::INT AS place
FROM payment_share
UNION ALL BY NAME
SELECT 'categories' AS panel, primary_category AS item, place, orders, revenue, avg_order_value
FROM top_categories
UNION ALL BY NAME
SELECT 'day_of_week' AS panel, order_day_of_week::TEXT AS item, orders,
       (row_number() OVER (ORDER BY order_day_of_week))::INT AS place
FROM orders_by_weekday
