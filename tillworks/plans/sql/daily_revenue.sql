SELECT order_date, count(*) AS orders, sum(order_amount)::DECIMAL(28, 2) AS revenue
FROM fct_orders
GROUP BY ALL
