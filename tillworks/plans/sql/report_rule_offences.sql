-- Per row and row-level rule: true if the row offends, and null if the rule skips it.
SELECT *,
       order_id IS NULL AS "not_null order_id",
       customer_id IS NULL AS "not_null customer_id",
       order_status IS NULL AS "not_null order_status",
       ordered_at IS NULL AS "not_null ordered_at",
       order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing',
                            'unavailable', 'approved', 'created') AS "in_set order_status",
       delivery_speed_tier NOT IN ('Fast', 'Normal', 'Slow', 'Not Delivered')
           AS "in_set delivery_speed_tier",
       customer_segment NOT IN ('One Time', 'Repeat', 'Loyal') AS "in_set customer_segment",
       primary_payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
           AS "in_set primary_payment_type",
       total_order_value NOT BETWEEN 0 AND 50000 AS "between total_order_value",
       total_payment_value NOT BETWEEN 0 AND 50000 AS "between total_payment_value",
       days_to_deliver NOT BETWEEN 0 AND 365 AS "between days_to_deliver"
FROM rpt_market_orders
