WITH states AS (
    SELECT customer_state, count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue,
           round(10 * sum(days_to_deliver) FILTER (is_delivered)
                 / count(days_to_deliver) FILTER (is_delivered)) / 10 AS avg_delivery_days
    FROM rpt_market_orders
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
       (row_number() OVER (ORDER BY revenue DESC, customer_state))::INT AS place,
       orders, revenue, avg_delivery_days,
       floor(revenue::DOUBLE / nullif(max(revenue) OVER (), 0)::DOUBLE * 100 + 0.5)::BIGINT
           AS pct_of_top
FROM states
QUALIFY place <= 10
