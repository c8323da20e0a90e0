-- Nine fields of every journal line, with its account's name and code.
SELECT m.id, m.date, m.name, m.account_id, a.name AS account_name, a.code AS account_code,
       m.debit, m.credit, m.balance
FROM move_lines m
LEFT JOIN erp_accounts a ON a.id = m.account_id
