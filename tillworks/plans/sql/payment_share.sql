SELECT primary_payment_type,
       CASE primary_payment_type
            WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Boleto'
            WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card'
            WHEN 'not_defined' THEN 'Other' ELSE primary_payment_type END AS display_name,
       orders, revenue,
       floor(orders / sum(orders) OVER () * 100 + 0.5)::INT AS share_pct
FROM payment_revenue
WHERE primary_payment_type IS NOT NULL
