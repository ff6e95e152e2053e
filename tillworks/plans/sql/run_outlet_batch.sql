-- raw_orders becomes FROM outlet_orders
-- raw_customers becomes FROM outlet_customers
WITH gate AS (SELECT bool_and(status = 'success') AS open FROM daily_batch_run)
SELECT 'step' AS section, step_name AS item, status, observed::DOUBLE AS figure FROM daily_batch_run
UNION ALL SELECT 'stored', 'fact_amount', NULL, coalesce(sum(order_amount), 0) FROM fct_orders
UNION ALL SELECT 'stored', 'completion_entries', NULL, open::INT FROM gate
UNION ALL SELECT section, item, NULL, figure FROM daily_report, gate WHERE open
