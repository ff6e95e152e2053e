SELECT *, price::DECIMAL(13, 2) + freight_value AS item_total
FROM raw_market_order_items
WHERE order_id IS NOT NULL
