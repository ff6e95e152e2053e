WITH checks(check_kind, subject, observed, light) AS (
    SELECT 'run', job_name, NULL,
           CASE status WHEN 'failed' THEN 'red' WHEN 'no_runs_found' THEN 'yellow' ELSE 'green' END
    FROM latest_run_per_job
    WHERE job_name IN ('market_ingestion', 'market_build')
    UNION ALL SELECT 'null_keys', 'order_id', null_order_ids, if(null_order_ids > 0, 'red', 'green')
              FROM quality_metrics
    UNION ALL SELECT 'null_keys', 'customer_id', null_customers,
                     if(null_customers > 0, 'red', 'green') FROM quality_metrics
    UNION ALL SELECT 'rows', table_name, grain_count, if(rows_ok, 'green', 'red')
              FROM threshold_checks
    UNION ALL SELECT 'freshness', table_name, age_seconds, if(fresh_ok IS FALSE, 'yellow', 'green')
              FROM threshold_checks
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', 'all', count(*) FILTER (light <> 'green'),
       arg_max(light, list_position(['green', 'yellow', 'red'], light))
FROM checks
