-- Each journal line at prefix lengths 2 to 5 with the chart row at that prefix key.
WITH lines AS (
    SELECT m.id, a.code AS account_code
    FROM move_lines m LEFT JOIN erp_accounts a ON a.id = m.account_id
),
keyed AS (
    SELECT l.id, l.account_code, lv.level,
           CASE WHEN regexp_full_match(substr(l.account_code, 1, lv.level), '[0-9]+')
                THEN CAST(substr(l.account_code, 1, lv.level) AS BIGINT) END AS chart_key
    FROM lines l CROSS JOIN (VALUES (2), (3), (4), (5)) AS lv(level)
)
SELECT k.id, k.account_code, CAST(k.level AS INTEGER) AS level, k.chart_key,
       c.statement, c.category, c.sub_category, c.description
FROM keyed k
LEFT JOIN account_chart c ON c.account_number = k.chart_key
