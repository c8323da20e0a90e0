-- Each journal line with the name, code, type and company of the account it references.
SELECT m.id AS line_id, m.account_id, a.name AS account_name, a.code AS account_code,
       a.account_type, a.company_id AS account_company_id
FROM move_lines m
LEFT JOIN erp_accounts a ON a.id = m.account_id
