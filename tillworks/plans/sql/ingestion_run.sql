SELECT feed, file_name,
       count(line_no) AS records,
       count(reason) AS bad_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(bad_records > 0, 'failed', 'loaded') AS status,
       if(bad_records > 0, 0, records) AS rows_loaded
FROM (SELECT DISTINCT feed, file_name FROM landing_lines)
LEFT JOIN landed_records USING (feed, file_name)
GROUP BY feed, file_name
