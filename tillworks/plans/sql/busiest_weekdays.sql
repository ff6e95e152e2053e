SELECT order_day_of_week, count(*) AS orders FROM rpt_market_orders GROUP BY ALL
