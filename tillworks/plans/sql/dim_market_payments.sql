SELECT order_id,
       sum(payment_value)::DECIMAL(14, 2) AS total_payment_value,
       count(*) AS payment_count,
       max(payment_installments) AS max_installments,
       first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential, payment_type)
           AS primary_payment_type
FROM stg_market_order_payments
GROUP BY order_id
