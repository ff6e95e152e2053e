SELECT count(*) FILTER (passed)::INT AS rules_passed,
       count(*) FILTER (NOT passed)::INT AS rules_failed,
       count(*)::INT AS rules_total,
       bool_and(passed) AS suite_passed,
       100 * rules_passed // rules_total AS quality_score
FROM report_quality_suite
