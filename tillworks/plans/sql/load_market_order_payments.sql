SELECT f[1] AS order_id, f[2]::INT AS payment_sequential, f[3] AS payment_type,
       f[4]::INT AS payment_installments, f[5]::DECIMAL(10, 2) AS payment_value
FROM loaded_records
WHERE feed = 'raw_market_order_payments'
