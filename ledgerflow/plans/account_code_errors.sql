-- Accounts whose code is '' or has a non-digit among its first five characters, with their line count.
SELECT a.id, a.code, a.deprecated,
       (SELECT count(*) FROM move_lines m WHERE m.account_id = a.id) AS line_count
FROM erp_accounts a
WHERE a.code IS NOT NULL AND NOT regexp_full_match(substr(a.code, 1, 5), '[0-9]+')
