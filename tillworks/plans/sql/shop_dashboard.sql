SELECT * FROM raw_order_count POSITIONAL JOIN order_kpis POSITIONAL JOIN orders_issue_counts
