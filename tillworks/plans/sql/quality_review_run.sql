SELECT rule_kind, column_name, unexpected,
       round(10000 * unexpected / nullif(observed, 0)) / 100 AS unexpected_pct,
       if(passed, if(unexpected > 0, 'yellow', 'green'), 'red') AS light,
       (SELECT s.quality_score FROM quality_score s) AS quality_score
FROM report_quality_suite
