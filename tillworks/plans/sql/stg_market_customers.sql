SELECT * REPLACE (lower(trim(customer_city, ' ')) AS customer_city,
                  upper(trim(customer_state, ' ')) AS customer_state)
FROM raw_market_customers
WHERE customer_id IS NOT NULL
