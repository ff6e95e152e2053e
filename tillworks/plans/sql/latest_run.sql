SELECT status AS latest_status, run_date AS latest_run_date,
       duration_seconds AS latest_duration, rows_processed AS latest_rows
FROM run_history
WHERE place = 1
UNION ALL
SELECT 'unknown', '', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM run_log)
