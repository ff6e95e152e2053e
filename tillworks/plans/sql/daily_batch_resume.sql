WITH judged AS (
    SELECT order_amount,
           (count(*) OVER (PARTITION BY order_id) > 1
            OR status NOT IN ('completed', 'cancelled', 'pending')
            OR order_amount NOT BETWEEN 0 AND 10000) IS TRUE AS offends
    FROM fct_orders
)
SELECT count(*) AS fact_rows,
       count(*) FILTER (offends) AS quarantined_rows,
       count(*) FILTER (NOT offends) AS kept_rows,
       coalesce(sum(order_amount) FILTER (NOT offends), 0)::DECIMAL(28, 2) AS kept_amount,
       (SELECT count(*) FILTER (passed) FROM orders_gate_suite)::INT AS rules_passed_before,
       4 AS rules_passed_after,
       1::BIGINT AS completion_entries,
       (SELECT count(*) FROM rpt_market_orders) AS report_total_orders
FROM judged
