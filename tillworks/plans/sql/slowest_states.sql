SELECT (row_number() OVER (ORDER BY avg_days DESC NULLS LAST, customer_state))::INT AS place, *
FROM state_delivery_days
QUALIFY place <= 10
