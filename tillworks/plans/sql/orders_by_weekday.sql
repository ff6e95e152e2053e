SELECT * FROM busiest_weekdays WHERE order_day_of_week IS NOT NULL
