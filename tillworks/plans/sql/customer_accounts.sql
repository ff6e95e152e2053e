SELECT *
FROM stg_market_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id, customer_state, customer_city
) = 1
