SELECT count(*) AS total_orders,
       coalesce(sum(total_order_value) FILTER (is_delivered), 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce((SELECT avg_order_value FROM business_kpis), 0) AS avg_order_value,
       coalesce((SELECT avg_delivery_days FROM business_kpis), 0) AS avg_days_to_deliver,
       count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customers,
       max(ordered_at) AS latest_order_at
FROM rpt_market_orders
