-- raw_market_orders becomes FROM raw_market_orders UNION ALL FROM load_market_orders
-- raw_market_customers becomes FROM raw_market_customers UNION ALL FROM load_market_customers
-- raw_market_order_items becomes FROM raw_market_order_items UNION ALL FROM load_market_order_items
-- raw_market_order_payments becomes FROM raw_market_order_payments UNION ALL FROM load_market_order_payments
SELECT files.*, total_orders AS report_rows, total_revenue AS delivered_revenue, latest_order_at,
       rules_passed, rules_failed, if(rules_failed = 0, 'success', 'failed') AS status,
       rules_failed = 0 AS published
FROM (SELECT count(*) FILTER (status = 'loaded') AS files_loaded,
             count(*) FILTER (status = 'failed') AS files_failed,
             coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded
      FROM ingestion_run
      WHERE feed IN ('raw_market_orders', 'raw_market_customers', 'raw_market_order_items',
                     'raw_market_order_payments', 'raw_market_products', 'raw_market_sellers',
                     'raw_market_category_translation')) files
POSITIONAL JOIN report_totals
POSITIONAL JOIN quality_score
