SELECT 'order_status' AS column_name, order_status AS column_value, orders FROM report_status_counts
UNION ALL SELECT 'delivery_speed_tier', * FROM delivery_tiers
UNION ALL SELECT 'customer_segment', * FROM report_segment_counts
UNION ALL SELECT 'primary_payment_type', * FROM report_payment_counts
