SELECT customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       lower(trim(email, ' ')) AS email,
       created_at::DATE AS customer_since
FROM raw_customers
WHERE customer_id IS NOT NULL
