SELECT r.order_id,
       r.customer_id,
       r.order_date::DATE AS order_date,
       lower(trim(r.status, ' ')) AS status,
       round(r.amount, 2)::DECIMAL(18, 2) AS order_amount,
       coalesce(r.status = 'completed', false) AS is_completed
FROM raw_orders r
WHERE r.order_id IS NOT NULL
