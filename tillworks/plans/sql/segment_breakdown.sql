SELECT *, floor(orders / max(orders) OVER () * 100 + 0.5)::INT AS pct_of_max
FROM segment_revenue
WHERE customer_segment IS NOT NULL
