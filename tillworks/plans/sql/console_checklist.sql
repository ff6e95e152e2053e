SELECT count(*) AS total_rows,
       max(ordered_at)::DATE AS latest_data,
       count(*) >= 90000 AS enough_rows,
       count(order_id) = count(*) AS order_ids_filled,
       count(customer_id) = count(*) AS customers_filled,
       count(ordered_at) = count(*) AS dates_filled,
       coalesce(min(total_order_value) >= 0, true) AS no_negative_values,
       enough_rows::INT + order_ids_filled::INT + customers_filled::INT + dates_filled::INT
           + no_negative_values::INT AS checks_passed,
       5 AS checks_total
FROM rpt_market_orders
