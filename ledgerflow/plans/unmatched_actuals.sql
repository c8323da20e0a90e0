-- uses: account_labels
-- Journal lines whose account code matches no chart key at any prefix length.
SELECT m.id, m.account_id, a.code AS account_code, 0 - m.balance AS balance
FROM move_lines m
LEFT JOIN account_labels a ON a.id = m.account_id
WHERE NOT coalesce(a.chart_match, false)
