SELECT order_id, total_order_value, total_payment_value,
       (total_payment_value - total_order_value)::DECIMAL(15, 2) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN total_payment_value IS NULL THEN 'unpaid'
            WHEN abs(difference) > 0.01 THEN if(difference < 0, 'underpaid', 'overpaid')
       END AS finding
FROM (SELECT DISTINCT order_id, total_order_value FROM fct_market_orders) o
FULL JOIN dim_market_payments USING (order_id)
WHERE finding IS NOT NULL
