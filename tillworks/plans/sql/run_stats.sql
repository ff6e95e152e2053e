WITH totals AS (
    SELECT count(*) AS total_runs,
           count(*) FILTER (ok) AS successful_runs,
           round(sum(duration_seconds) FILTER (ok) / count(duration_seconds) FILTER (ok))::BIGINT
               AS avg_duration,
           round(100 * sum(rows_per_second) FILTER (ok)
                 / (100 * count(rows_per_second) FILTER (ok)))::BIGINT AS avg_throughput,
           max(rows_processed) AS max_rows
    FROM (SELECT *, status = 'success' AS ok FROM run_log)
)
SELECT *, round_even(1000 * successful_runs / greatest(total_runs, 1), 0) / 10 AS success_rate
FROM totals
