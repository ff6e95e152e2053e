SELECT order_year, order_month_num, printf('%d-%02d', order_year, order_month_num) AS month_label,
       count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue
FROM rpt_market_orders
WHERE ordered_at IS NOT NULL
GROUP BY ALL
