SELECT * EXCLUDE (log_id) FROM agent_activity_log
UNION ALL
SELECT 'quality', TIMESTAMP '2025-01-29 07:00:00', 'warning',
       left(reason || ' ' || line_text, 500), '#table-care'
FROM load_rejected_lines
