SELECT round(10 * sum(days_to_deliver) / count(days_to_deliver)) / 10 AS avg_days,
       max(days_to_deliver) AS max_days
FROM rpt_market_orders
WHERE is_delivered
