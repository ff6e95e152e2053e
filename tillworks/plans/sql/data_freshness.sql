SELECT max(ordered_at) AS latest_order_at FROM rpt_market_orders
