SELECT (row_number() OVER (
           ORDER BY r.run_date DESC, run_id DESC, pipeline_name DESC, status DESC,
                    duration_seconds DESC, rows_processed DESC, rows_per_second DESC
       ))::INT AS place,
       * REPLACE (strftime(r.run_date, '%Y-%m-%d %H:%M') AS run_date)
FROM run_log r
QUALIFY place <= 30
