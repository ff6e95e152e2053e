SELECT order_id,
       customer_id,
       lower(trim(r.order_status, ' ')) AS order_status,
       order_purchase_timestamp AS ordered_at,
       order_approved_at AS approved_at,
       order_delivered_carrier_date AS shipped_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_delivery_at,
       coalesce(lower(trim(r.order_status, ' ')) = 'delivered', false) AS is_delivered,
       coalesce(lower(trim(r.order_status, ' ')) = 'canceled', false) AS is_canceled,
       (delivered_at::DATE - ordered_at::DATE)::INT AS days_to_deliver,
       (estimated_delivery_at::DATE - delivered_at::DATE)::INT AS days_early_or_late
FROM raw_market_orders r
WHERE order_id IS NOT NULL
