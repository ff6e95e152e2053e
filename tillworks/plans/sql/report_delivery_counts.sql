SELECT delivery_speed_tier, count(*) AS orders
FROM rpt_market_orders
WHERE is_delivered
GROUP BY ALL
