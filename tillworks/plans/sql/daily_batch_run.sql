WITH gate AS (SELECT bool_and(passed) AS open FROM orders_gate_suite)
SELECT 'source_count' AS step_name, 'success' AS status, count(*) AS observed FROM raw_orders
UNION ALL SELECT 'build', 'success', count(*) FROM fct_orders
UNION ALL SELECT rule_name, if(passed, 'success', 'failed'), unexpected FROM orders_gate_suite
UNION ALL SELECT 'log_completion', if(open, 'success', 'skipped'), if(open, 4, NULL) FROM gate
UNION ALL SELECT 'report', if(open, 'success', 'skipped'),
                 if(open, (SELECT count(*) FROM rpt_market_orders), NULL) FROM gate
