WITH changes AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM loaded_order_records
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS change_kind FROM raw_market_orders ANTI JOIN changes USING (order_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN raw_market_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN raw_market_orders USING (order_id)
