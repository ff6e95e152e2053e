SELECT count(*) - count(order_id) AS null_order_ids,
       count(*) - count(customer_name) AS null_customers,
       count(*) FILTER (order_amount < 0) AS invalid_amounts,
       count(*) - count(*) FILTER (status IN ('completed', 'cancelled', 'pending'))
           AS invalid_statuses
FROM fct_orders
