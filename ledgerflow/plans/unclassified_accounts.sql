-- uses: account_labels
-- Accounts whose code matches no chart row, with their journal line count and flipped balance total.
SELECT a.id AS account_id, a.code AS account_code, a.name AS account_name,
       (SELECT count(*) FROM move_lines m WHERE m.account_id = a.id) AS line_count,
       (SELECT sum(0 - m.balance) FROM move_lines m WHERE m.account_id = a.id) AS balance_total
FROM account_labels a
WHERE NOT a.chart_match
