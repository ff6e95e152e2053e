SELECT *
FROM stg_market_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY seller_state, seller_city, seller_zip_code_prefix
) = 1
