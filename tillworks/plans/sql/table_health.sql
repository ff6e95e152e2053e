SELECT table_name,
       CASE table_name[:3] WHEN 'raw' THEN 'Ingestion' WHEN 'stg' THEN 'Transformation'
                           WHEN 'rpt' THEN 'Analytics Layer' ELSE 'Modeling' END AS stage,
       CASE table_name[:3] WHEN 'raw' THEN 'Raw' WHEN 'stg' THEN 'Staging' WHEN 'fct' THEN 'Fact'
                           WHEN 'dim' THEN 'Dimension' ELSE 'Reporting' END AS layer,
       row_count,
       row_count > 0 AS healthy
FROM table_counts
