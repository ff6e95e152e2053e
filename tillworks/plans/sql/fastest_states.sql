SELECT * EXCLUDE (max_days) FROM state_delivery_days ORDER BY avg_days, customer_state LIMIT 10
