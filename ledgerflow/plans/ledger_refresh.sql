-- uses: current_classified_actuals, plan_lines
-- The ledger with each journal line in its latest version, and the plan rows that have a statement.
SELECT id, date, name, account_id, account_name, account_code, debit, credit, balance, statement, category, sub_category, description, version
FROM current_classified_actuals
UNION ALL
SELECT id, date, name, account_id, account_name, account_code, debit, credit, balance, statement, category, sub_category, description, version
FROM plan_lines WHERE statement IS NOT NULL
