-- Every line but the headers, with its fields and the reason, if any, why it cannot load.
-- A column is described by its kind, or by its width if it is text of limited length.
WITH layouts(feed, kinds) AS (VALUES
    ('raw_orders', ['bigint', 'text', 'time', 'text', 'amount']),
    ('raw_customers', ['text', 'text', 'text', 'text', 'time']),
    ('raw_market_orders', ['50', '50', '20', 'time', 'time', 'time', 'time', 'time']),
    ('raw_market_customers', ['50', '50', '10', '100', '5']),
    ('raw_market_order_items', ['50', 'int', '50', '50', 'time', 'money', 'money']),
    ('raw_market_order_payments', ['50', 'int', '20', 'int', 'money']),
    ('raw_market_products', ['50', '100', 'int', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('raw_market_sellers', ['50', '10', '100', '5']),
    ('raw_market_category_translation', ['100', '100'])
), tokenised AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS tokens
    FROM landing_lines LEFT JOIN layouts USING (feed)
    WHERE line_no <> 1
), split AS (
    SELECT *, [CASE WHEN NOT regexp_full_match(v, '[ \t]*') THEN v END
               FOR v IN [if(t LIKE '"%', replace(t[2:-2], '""', '"'), t) FOR t IN tokens]] AS f
    FROM tokenised
), checked AS (
    SELECT *, [CASE
        WHEN f[i] IS NULL THEN NULL
        WHEN length(f[i]) > try_cast(kinds[i] AS INT) THEN 'too_long'
        WHEN kinds[i] = 'time' AND (
            f[i] LIKE '0000%' OR length(f[i]) <> 19
            OR strftime(try_strptime(f[i], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
               IS DISTINCT FROM f[i]) THEN 'bad_timestamp'
        WHEN kinds[i] IN ('int', 'bigint') AND NOT regexp_full_match(f[i], '[+-]?[0-9]+')
            OR kinds[i] IN ('money', 'amount')
               AND NOT regexp_full_match(f[i], '[+-]?[0-9]+([.][0-9]+)?')
            OR kinds[i] = 'int' AND try_cast(f[i] AS INT) IS NULL
            OR kinds[i] = 'bigint' AND try_cast(f[i] AS BIGINT) IS NULL
            OR kinds[i] = 'money' AND try_cast(f[i] AS DECIMAL(10, 2)) IS NULL
            OR kinds[i] = 'amount' AND try_cast(f[i] AS DECIMAL(18, 4)) IS NULL THEN 'bad_number'
        END FOR i IN range(1, len(f) + 1)] AS problems
    FROM split
)
SELECT feed, file_name, line_no, line_text, f,
       CASE WHEN kinds IS NULL THEN 'unknown_feed'
            WHEN array_to_string(tokens, ',') <> line_text OR len(f) <> len(kinds) THEN 'bad_fields'
            ELSE [p FOR p IN problems IF p IS NOT NULL][1] END AS reason
FROM checked
