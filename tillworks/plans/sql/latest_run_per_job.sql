SELECT pipeline_name AS job_name, run_id, run_date, status
FROM run_log
WHERE pipeline_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pipeline_name ORDER BY run_date DESC, run_id DESC, status DESC
) = 1
UNION ALL
SELECT pipeline_name, NULL, NULL, 'no_runs_found'
FROM (VALUES ('market_ingestion'), ('market_build'), ('market_backfill')) expected(pipeline_name)
ANTI JOIN run_log USING (pipeline_name)
