-- uses: account_labels
-- Totals of the lines as they were at the start of 2026 (UTC) and as they are now.
WITH versions AS (
    SELECT TRUE AS current, * FROM move_lines
    UNION ALL
    SELECT FALSE AS current, * FROM move_lines WHERE write_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
lines AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY current, id ORDER BY write_date DESC) = 1
),
labelled AS (
    SELECT l.current, 0 - l.balance AS balance, coalesce(a.statement, '') AS statement,
           CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(date_trunc('month', try_strptime(l.date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) AS DATE) END AS month
    FROM lines l LEFT JOIN account_labels a ON a.id = l.account_id
),
totals AS (
    SELECT statement, month, count(*) FILTER (NOT current) AS lines_before, count(*) FILTER (current) AS lines_now,
           coalesce(sum(balance) FILTER (NOT current), 0) AS before, coalesce(sum(balance) FILTER (current), 0) AS now
    FROM labelled GROUP BY ALL
)
SELECT statement, month, lines_before, lines_now, round(before, 2) AS total_before, round(now, 2) AS total_now, round(now - before, 2) AS change
FROM totals
