WITH described AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                            WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE SELECT * FROM rpt_market_orders)
), counted AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM rpt_market_orders)
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
)
SELECT column_name, ordinal, data_type, row_count, row_count - filled AS null_count
FROM described JOIN counted USING (column_name)
