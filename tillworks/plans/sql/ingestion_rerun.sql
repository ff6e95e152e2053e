WITH landed AS (
    SELECT *, (SELECT count(*) FROM loaded_records WHERE feed = table_name) AS n
    FROM table_counts
    WHERE starts_with(table_name, 'raw_')
)
SELECT table_name, row_count AS rows_before, row_count + n AS rows_after_load,
       row_count + 2 * n AS rows_after_rerun, n AS rows_after_overwrite
FROM landed
