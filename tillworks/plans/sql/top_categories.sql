WITH categories AS (
    SELECT primary_category, ' ' || replace(primary_category, '_', ' ') AS words,
           count(*) AS orders, sum(total_order_value)::DECIMAL(28, 2) AS revenue
    FROM rpt_market_orders
    WHERE primary_category IS NOT NULL
    GROUP BY ALL
)
SELECT primary_category,
       (row_number() OVER (ORDER BY revenue DESC, primary_category))::INT AS place,
       if(primary_category = '', 'Unknown', array_to_string(
           [if(regexp_full_match(words[i - 1:i], '[^A-Za-z0-9][a-z]'), upper(words[i]), words[i])
            FOR i IN range(2, 22)], '')) AS display_name,
       orders, revenue,
       round(100 * revenue / orders) / 100 AS avg_order_value
FROM categories
QUALIFY place <= 12
