SELECT f[1] AS product_id, f[2] AS product_category_name,
       f[3]::INT AS product_name_length, f[4]::INT AS product_description_length,
       f[5]::INT AS product_photos_qty, f[6]::INT AS product_weight_g,
       f[7]::INT AS product_length_cm, f[8]::INT AS product_height_cm, f[9]::INT AS product_width_cm
FROM loaded_records
WHERE feed = 'raw_market_products'
