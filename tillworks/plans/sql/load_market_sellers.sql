SELECT f[1] AS seller_id, f[2] AS seller_zip_code_prefix, f[3] AS seller_city, f[4] AS seller_state
FROM loaded_records
WHERE feed = 'raw_market_sellers'
