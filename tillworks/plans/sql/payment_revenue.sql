SELECT primary_payment_type, count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue
FROM rpt_market_orders
GROUP BY ALL
