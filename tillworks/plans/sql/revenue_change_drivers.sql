WITH counted AS (
    SELECT date_trunc('month', ordered_at)::DATE AS order_month, dimension, item,
           count(*) AS orders, sum(total_order_value) AS revenue
    FROM (SELECT *, unnest(['customer_segment', 'customer_state', 'primary_category']) AS dimension,
                 unnest([customer_segment, customer_state, primary_category]) AS item
          FROM rpt_market_orders WHERE ordered_at IS NOT NULL)
    GROUP BY ALL
), compared AS (
    SELECT coalesce(a.order_month, (b.order_month + INTERVAL 1 MONTH)::DATE) AS order_month,
           coalesce(a.dimension, b.dimension) AS dimension, coalesce(a.item, b.item) AS item,
           coalesce(a.orders, 0) AS orders, coalesce(b.orders, 0) AS prior_orders,
           coalesce(a.revenue, 0)::DECIMAL(28, 2) AS revenue,
           coalesce(b.revenue, 0)::DECIMAL(28, 2) AS prior_revenue
    FROM counted a FULL JOIN counted b ON a.order_month = b.order_month + INTERVAL 1 MONTH
        AND a.dimension = b.dimension AND a.item IS NOT DISTINCT FROM b.item
), in_cents AS (
    SELECT *, (orders - prior_orders) * (prior_revenue * 100)::HUGEINT AS cents FROM compared
    WHERE order_month IN (SELECT order_month FROM counted)
)
SELECT order_month, dimension, item,
       row_number() OVER (PARTITION BY order_month, dimension
                          ORDER BY abs(revenue - prior_revenue) DESC, item NULLS LAST)::INT AS place,
       orders, prior_orders, revenue, prior_revenue,
       if(prior_orders = 0, revenue - prior_revenue,
          (sign(cents) * ((2 * abs(cents) + prior_orders) // (2 * prior_orders)))::DECIMAL(28, 0) * 0.01
       )::DECIMAL(28, 2) AS volume_effect,
       (revenue - prior_revenue - volume_effect)::DECIMAL(28, 2) AS value_effect
FROM in_cents
