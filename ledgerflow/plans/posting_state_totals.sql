-- uses: account_labels
-- Classified actuals by posting state and statement label: line count and flipped balance total.
SELECT m.parent_state, coalesce(a.statement, '') AS statement,
       count(*) AS row_count, sum(0 - m.balance) AS balance_total
FROM move_lines m
LEFT JOIN account_labels a ON a.id = m.account_id
GROUP BY ALL
