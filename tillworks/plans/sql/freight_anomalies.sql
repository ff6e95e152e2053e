SELECT * EXCLUDE (non_positive, freight_exceeds_value)
FROM order_value_anomalies
WHERE freight_exceeds_value
