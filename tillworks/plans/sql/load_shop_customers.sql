SELECT f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
       f[5]::TIMESTAMP AS created_at
FROM loaded_records
WHERE feed = 'raw_customers'
