-- uses: account_labels
-- Classified actuals by company, statement label and month: line count and flipped balance total.
SELECT m.company_id, coalesce(a.statement, '') AS statement,
       CAST(date_trunc('month', CASE WHEN regexp_full_match(m.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(m.date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END) AS DATE) AS month,
       count(*) AS row_count, sum(0 - m.balance) AS balance_total
FROM move_lines m
LEFT JOIN account_labels a ON a.id = m.account_id
GROUP BY ALL
