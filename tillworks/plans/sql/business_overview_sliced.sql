WITH slices(slice_name, year, segment, state, category) AS (VALUES
    ('year', 2024, NULL, NULL, NULL),
    ('loyal_state', NULL, 'Loyal', 'KV', NULL),
    ('narrow', 2024, 'One Time', 'KV', 'home_textiles'),
    ('quoted', NULL, NULL, NULL, 'kids'' toys')
), members AS (
    SELECT slice_name, r.*,
           unnest(['kpis', 'revenue_trend', 'segments', 'states', 'delivery', 'payments',
                   'categories', 'day_of_week']) AS panel,
           unnest(['all', strftime(ordered_at, '%Y-%m'), customer_segment, customer_state,
                   delivery_speed_tier, primary_payment_type, primary_category,
                   order_day_of_week::TEXT]) AS item
    FROM slices LEFT JOIN rpt_market_orders r
      ON (year IS NULL OR year = order_year) AND (segment IS NULL OR segment = customer_segment)
     AND (state IS NULL OR state = customer_state)
     AND (category IS NULL OR category = primary_category)
), measured AS (
    SELECT slice_name, panel, item, count(order_id) AS orders,
           CASE WHEN panel = 'kpis' THEN sum(total_order_value * is_delivered::INT)
                WHEN panel NOT IN ('delivery', 'day_of_week') THEN sum(total_order_value)
           END::DECIMAL(28, 2) AS revenue,
           round(100 * revenue / CASE panel WHEN 'categories' THEN orders
                                            WHEN 'kpis' THEN nullif(count_if(is_delivered), 0)
                                 END) / 100 AS avg_order_value,
           if(panel IN ('kpis', 'states'),
              round(10 * sum(days_to_deliver) FILTER (is_delivered)
                    / count(days_to_deliver) FILTER (is_delivered)) / 10,
              NULL) AS avg_delivery_days,
           if(panel = 'kpis' AND orders > 0,
              round(1000 * count(*) FILTER (is_delivered) / orders) / 10, NULL) AS delivery_rate,
           if(panel = 'kpis' AND orders > 0,
              round(1000 * count(*) FILTER (customer_segment IN ('Repeat', 'Loyal')) / orders) / 10,
              NULL) AS retention_rate
    FROM members
    WHERE item IS NOT NULL
    GROUP BY slice_name, panel, item
)
SELECT slice_name, panel, item,
       (row_number() OVER (
           PARTITION BY slice_name, panel
           ORDER BY CASE WHEN panel IN ('states', 'categories') THEN revenue
                         WHEN panel IN ('segments', 'delivery', 'payments') THEN orders END DESC,
                    item))::INT AS place,
       * EXCLUDE (slice_name, panel, item)
FROM measured
QUALIFY NOT (panel = 'states' AND place > 10 OR panel = 'categories' AND place > 12)
