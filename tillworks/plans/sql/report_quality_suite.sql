WITH counted AS (
    UNPIVOT (SELECT [count(COLUMNS('^\w+ \w+$')), count(nullif(COLUMNS('^\w+ \w+$'), false))]
             FROM report_rule_offences)
    ON COLUMNS(*) INTO NAME rule VALUE counts
)
SELECT split_part(rule, ' ', 1) AS rule_kind,
       split_part(rule, ' ', 2) AS column_name,
       counts[1]::DOUBLE AS observed,
       counts[2] AS unexpected,
       if(column_name IN ('days_to_deliver', 'customer_segment', 'primary_payment_type'),
          20 * unexpected <= counts[1], unexpected = 0) AS passed
FROM counted
UNION ALL
SELECT 'row_count', '*', count(*), NULL, count(*) BETWEEN 90000 AND 250000 FROM rpt_market_orders
UNION ALL
SELECT 'mean', 'total_order_value', mean_value, NULL, coalesce(mean_value BETWEEN 50 AND 500, false)
FROM (SELECT sum(total_order_value) * 100 / (count(*) * 100) AS mean_value FROM rpt_market_orders)
