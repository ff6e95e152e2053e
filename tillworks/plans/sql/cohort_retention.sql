WITH orders AS (
    SELECT customer_unique_id, ordered_at,
           date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_unique_id))::DATE
               AS cohort_month
    FROM rpt_market_orders
    WHERE customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM orders GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, ordered_at::DATE)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS active_buyers
    FROM orders
    GROUP BY ALL
)
SELECT *, round(1000 * active_buyers / cohort_size) / 10 AS retention_pct
FROM activity JOIN sizes USING (cohort_month)
