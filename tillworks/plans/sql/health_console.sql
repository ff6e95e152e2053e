SELECT * EXCLUDE (checks_total),
       floor(healthy_tables / 19 * 50 + checks_passed / 5 * 50)::INT AS health_score,
       if(health_score < 80, 'Warning', 'Healthy') AS verdict
FROM console_checklist
POSITIONAL JOIN (SELECT count(*)::INT AS healthy_tables FROM table_health WHERE healthy)
