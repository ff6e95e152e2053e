SELECT f[1] AS product_category_name, f[2] AS product_category_name_english
FROM loaded_records
WHERE feed = 'raw_market_category_translation'
