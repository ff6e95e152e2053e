SELECT order_id, order_date, customer_name, status, order_amount, is_completed FROM fct_orders
