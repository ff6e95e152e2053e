SELECT file_name, line_no,
       f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status,
       f[4]::TIMESTAMP AS order_purchase_timestamp,
       f[5]::TIMESTAMP AS order_approved_at,
       f[6]::TIMESTAMP AS order_delivered_carrier_date,
       f[7]::TIMESTAMP AS order_delivered_customer_date,
       f[8]::TIMESTAMP AS order_estimated_delivery_date
FROM loaded_records
WHERE feed = 'raw_market_orders'
