SELECT * REPLACE (lower(trim(seller_city, ' ')) AS seller_city,
                  upper(trim(seller_state, ' ')) AS seller_state)
FROM raw_market_sellers
WHERE seller_id IS NOT NULL
