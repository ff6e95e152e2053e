SELECT product_id, category,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM stg_market_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY category, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) = 1
