SELECT order_date::DATE AS order_date,
       count(*) AS orders,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(round(amount, 2)) FILTER (status = 'completed'), 0)::DECIMAL(28, 2)
           AS completed_revenue
FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY ALL
