WITH deadlines AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS deadline
    FROM raw_market_order_items WHERE seller_id IS NOT NULL GROUP BY ALL
), shipped AS (
    SELECT *, ordered_at <= approved_at AND approved_at <= shipped_at
              AND shipped_at <= delivered_at AS timed
    FROM rpt_market_orders JOIN deadlines USING (order_id)
    LEFT JOIN dim_market_sellers USING (seller_id)
    WHERE is_delivered
)
SELECT seller_state, customer_state, count(*) AS shipments,
       count(*) FILTER (shipped_at > deadline) AS late_handovers,
       count(*) FILTER (days_early_or_late < 0) AS late_deliveries,
       count(*) FILTER (timed) AS timed_shipments,
       sum(epoch(approved_at - ordered_at)) FILTER (timed) / timed_shipments / 3600 AS approval_hours,
       sum(epoch(shipped_at - approved_at)) FILTER (timed) / timed_shipments / 3600 AS handling_hours,
       sum(epoch(delivered_at - shipped_at)) FILTER (timed) / timed_shipments / 3600 AS transit_hours
FROM shipped GROUP BY seller_state, customer_state
