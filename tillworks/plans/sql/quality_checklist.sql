WITH checks AS (
    SELECT *, CASE metric WHEN 'total_orders' THEN observed BETWEEN 90000 AND 250000
                          WHEN 'zero_values' THEN observed < 1000
                          ELSE observed = 0 END AS passed
    FROM (UNPIVOT (SELECT * FROM quality_metrics) ON COLUMNS(*) INTO NAME metric VALUE observed)
)
SELECT *, (SELECT count(*) FROM checks WHERE passed)::INT AS checks_passed FROM checks
