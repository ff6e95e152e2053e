SELECT p.*,
       coalesce((SELECT min(t.product_category_name_english)
                 FROM raw_market_category_translation t
                 WHERE t.product_category_name = p.product_category_name),
                p.product_category_name) AS category
FROM raw_market_products p
WHERE product_id IS NOT NULL
