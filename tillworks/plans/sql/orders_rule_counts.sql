SELECT 'order_id_not_null' AS rule_name, true AS in_gate,
       count(*) AS observed, count(*) - count(order_id) AS unexpected
FROM fct_orders
UNION ALL
SELECT 'order_id_unique', true, count(order_id), count(order_id) FILTER (copies > 1)
FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS copies FROM fct_orders)
UNION ALL
SELECT 'status_in_set', true, count(status),
       count(*) FILTER (status NOT IN ('completed', 'cancelled', 'pending'))
FROM fct_orders
UNION ALL
SELECT 'order_amount_between', true, count(order_amount),
       count(*) FILTER (order_amount NOT BETWEEN 0 AND 10000)
FROM fct_orders
UNION ALL
SELECT 'customer_name_not_null', false, count(*), count(*) - count(customer_name) FROM fct_orders
UNION ALL
SELECT 'row_count_between', false, count(*), NULL FROM fct_orders
