SELECT count(*) AS raw_order_count FROM raw_orders
