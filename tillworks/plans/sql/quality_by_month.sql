SELECT date_trunc('month', ordered_at)::DATE AS order_month,
       count(*) AS total_orders,
       count(*) - count(customer_id) AS null_customers,
       count(*) - count(customer_unique_id) AS unknown_buyers,
       count(*) FILTER (total_order_value < 0) AS negative_values,
       count(*) FILTER (total_order_value = 0) AS zero_values,
       count(*) FILTER ("in_set order_status") AS invalid_statuses,
       count(*) FILTER ("between days_to_deliver") AS odd_delivery_days,
       count(*) - count(total_payment_value) AS unpaid_orders
FROM report_rule_offences
GROUP BY ALL
