WITH months AS (
    SELECT primary_category, date_trunc('month', ordered_at)::DATE AS order_month,
           count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue
    FROM rpt_market_orders
    WHERE primary_category IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (row_number() OVER (PARTITION BY m.order_month ORDER BY m.revenue DESC, m.primary_category))
           ::INT AS place,
       p.revenue AS prior_revenue,
       if(p.revenue > 0, round(1000 * (m.revenue - p.revenue) / p.revenue) / 10 + 0, NULL)
           AS growth_pct
FROM months m
LEFT JOIN months p
  ON p.primary_category = m.primary_category AND p.order_month + INTERVAL 1 YEAR = m.order_month
