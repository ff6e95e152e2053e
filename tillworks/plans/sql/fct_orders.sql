SELECT order_id, order_date, order_amount, status, is_completed,
       full_name AS customer_name, email AS customer_email, customer_since
FROM stg_orders LEFT JOIN stg_customers USING (customer_id)
