SELECT count(order_id) AS total_orders,
       count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_id) AS null_customers,
       count(*) - count(ordered_at) AS null_dates,
       count(*) FILTER (total_order_value < 0) AS negative_values,
       count(*) FILTER ("in_set order_status") AS invalid_statuses,
       count(*) FILTER (total_order_value = 0) AS zero_values
FROM report_rule_offences
