SELECT delivery_speed_tier, count(*) AS orders,
       round(100 * sum(total_order_value) / count(*)) / 100 AS avg_value
FROM rpt_market_orders
WHERE is_delivered
GROUP BY ALL
