SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start,
       count(*) AS row_count,
       count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customers,
       count(*) FILTER (lower(trim(order_status, ' ')) NOT IN (
           'delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved',
           'created')) AS invalid_statuses,
       max(order_purchase_timestamp) AS latest_order_at
FROM raw_market_orders
GROUP BY ALL
