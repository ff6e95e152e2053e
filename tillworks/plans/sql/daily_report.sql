WITH totals AS (
    SELECT * EXCLUDE (latest_order_at),
           (SELECT rules_passed FROM quality_score) AS quality_checks_passed,
           13 AS quality_checks_total,
           sign(null_order_ids) AS data_issues
    FROM report_totals
), figures AS (
    SELECT 'totals' AS section, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM totals) ON COLUMNS(*) INTO NAME item VALUE figure)
    UNION ALL SELECT 'status', * FROM report_status_counts
    UNION ALL SELECT 'delivery', * FROM report_delivery_counts
    UNION ALL SELECT 'segment', * FROM report_segment_counts
    UNION ALL SELECT 'payment', * FROM report_payment_counts
)
SELECT *, (SELECT latest_order_at FROM report_totals) AS latest_order_at FROM figures
