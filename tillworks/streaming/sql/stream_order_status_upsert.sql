SELECT f[1] AS order_id, lower(trim(f[3], ' ')) AS order_status,
       f[4]::TIMESTAMP AS ordered_at, f[7]::TIMESTAMP AS delivered_at, file_name,
       count(*) OVER (PARTITION BY f[1]) AS versions
FROM landed_records
WHERE feed = 'raw_market_orders' AND reason IS NULL AND f[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
