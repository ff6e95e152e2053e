SELECT order_id, customer_id, order_status, ordered_at, total_order_value, total_payment_value,
       concat_ws(',', if("not_null customer_id", 'customer_id', NULL),
                      if("not_null order_status" OR "in_set order_status", 'order_status', NULL),
                      if("not_null ordered_at", 'ordered_at', NULL),
                      if("between total_order_value", 'total_order_value', NULL),
                      if("between total_payment_value", 'total_payment_value', NULL))
           AS broken_columns
FROM report_rule_offences
WHERE broken_columns <> ''
