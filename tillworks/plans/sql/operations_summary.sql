SELECT floor(healthy_tables / 19 * 60 + success_rate / 100 * 40)::INT AS health_score,
       healthy_tables, success_rate, avg_duration, avg_throughput, prod_total,
       total_rows AS rpt_rows, latest_data, latest_run.*
FROM (SELECT count(*)::INT AS healthy_tables FROM table_health WHERE healthy)
POSITIONAL JOIN run_stats
POSITIONAL JOIN production_row_total
POSITIONAL JOIN console_checklist
POSITIONAL JOIN latest_run
