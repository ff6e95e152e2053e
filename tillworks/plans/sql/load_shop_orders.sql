SELECT f[1]::BIGINT AS order_id, f[2] AS customer_id, f[3]::TIMESTAMP AS order_date,
       f[4] AS status, f[5]::DECIMAL(18, 4) AS amount
FROM loaded_records
WHERE feed = 'raw_orders'
