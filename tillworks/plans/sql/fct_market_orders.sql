WITH baskets AS (
    SELECT order_id, count(*) AS items, sum(price) AS prices, sum(freight_value) AS freights,
           first(category ORDER BY price DESC NULLS LAST, order_item_id, i.product_id) AS dearest
    FROM stg_market_order_items i LEFT JOIN dim_market_products USING (product_id)
    GROUP BY order_id
)
SELECT o.*,
       coalesce(items, 0) AS total_items,
       coalesce(prices, 0)::DECIMAL(14, 2) AS total_price,
       coalesce(freights, 0)::DECIMAL(14, 2) AS total_freight,
       (total_price + total_freight)::DECIMAL(14, 2) AS total_order_value,
       dearest AS primary_category
FROM stg_market_orders o LEFT JOIN baskets USING (order_id)
