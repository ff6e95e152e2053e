SELECT customer_unique_id,
       count(DISTINCT order_id) AS order_count,
       min(ordered_at) AS first_order_at,
       max(ordered_at) AS last_order_at,
       CASE order_count WHEN 0 THEN NULL WHEN 1 THEN 'One Time' WHEN 2 THEN 'Repeat'
                        ELSE 'Loyal' END AS customer_segment
FROM customer_accounts LEFT JOIN stg_market_orders USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
