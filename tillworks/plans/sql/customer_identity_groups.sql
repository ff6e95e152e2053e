WITH RECURSIVE addresses AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_id
    FROM stg_customers
    WHERE email NOT IN ('', 'none@shop.invalid')
), links(a, b) AS (
    SELECT customer_id, first_id FROM addresses UNION SELECT first_id, customer_id FROM addresses
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), accounts AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size,
           count(DISTINCT order_id) AS group_orders
    FROM accounts LEFT JOIN stg_orders USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM accounts JOIN totals USING (group_id)
