WITH groups AS (
    SELECT if(customer_segment IN ('Repeat', 'Loyal'), 'returning', 'one_time') AS buyer_group,
           count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue
    FROM rpt_market_orders
    WHERE customer_segment IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(1000 * revenue / nullif(sum(revenue) OVER (), 0)) / 10 AS revenue_pct FROM groups
