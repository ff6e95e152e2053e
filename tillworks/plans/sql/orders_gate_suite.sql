SELECT rule_name, observed, unexpected, unexpected = 0 AS passed,
       max(unexpected) OVER () = 0 AS suite_passed
FROM orders_rule_counts
WHERE in_gate
