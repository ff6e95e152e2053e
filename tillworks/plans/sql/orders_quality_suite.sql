SELECT *, bool_and(passed) OVER () AS suite_passed
FROM (SELECT rule_name, observed, unexpected,
             coalesce(unexpected = 0, observed BETWEEN 1 AND 10000) AS passed
      FROM orders_rule_counts)
