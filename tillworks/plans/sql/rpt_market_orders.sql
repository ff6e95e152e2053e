-- Here and elsewhere a quotient is scaled to whole units before it is rounded. DuckDB divides in
-- floating point, where only a half of a whole number is exact.
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, customer_segment,
       order_status, ordered_at, approved_at, shipped_at, delivered_at, estimated_delivery_at,
       is_delivered, is_canceled, days_to_deliver, days_early_or_late,
       CASE WHEN delivered_at IS NULL THEN 'Not Delivered'
            WHEN days_early_or_late < 0 THEN 'Late'
            WHEN days_early_or_late IS NOT NULL THEN 'On Time' END AS delivery_status,
       CASE WHEN days_to_deliver > 14 THEN 'Slow'
            WHEN days_to_deliver > 7 THEN 'Normal'
            WHEN days_to_deliver IS NOT NULL THEN 'Fast'
            ELSE 'Not Delivered' END AS delivery_speed_tier,
       total_items, total_price, total_freight, total_order_value,
       primary_category, primary_payment_type, total_payment_value,
       (round(10000 * total_freight::DECIMAL(38, 2) / nullif(total_order_value, 0))::BIGINT * 0.01)
           ::DECIMAL(14, 2) AS freight_pct_of_order,
       year(ordered_at)::INT AS order_year,
       month(ordered_at)::INT AS order_month_num,
       dayofweek(ordered_at)::INT AS order_day_of_week
FROM fct_market_orders
LEFT JOIN customer_accounts USING (customer_id)
LEFT JOIN dim_market_customers USING (customer_unique_id)
LEFT JOIN dim_market_payments USING (order_id)
