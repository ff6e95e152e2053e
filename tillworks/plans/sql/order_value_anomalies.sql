SELECT order_id, order_status, total_items, total_freight, total_order_value,
       total_order_value <= 0 AS non_positive, total_price < 0 AS freight_exceeds_value
FROM rpt_market_orders
WHERE non_positive OR freight_exceeds_value
