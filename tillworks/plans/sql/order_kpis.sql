SELECT count(*) AS total_orders,
       coalesce(sum(order_amount) FILTER (is_completed), 0)::DECIMAL(28, 2) AS total_revenue,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders
FROM fct_orders
