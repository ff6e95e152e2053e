WITH months AS (
    SELECT date_trunc('month', ordered_at)::DATE AS order_month, r.primary_payment_type,
           count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue,
           round(10 * sum(max_installments) / count(max_installments)) / 10 AS avg_installments
    FROM rpt_market_orders r LEFT JOIN dim_market_payments USING (order_id)
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, primary_payment_type, orders, revenue,
       round(1000 * orders / sum(orders) OVER (PARTITION BY order_month)) / 10 AS share_pct,
       avg_installments
FROM months
