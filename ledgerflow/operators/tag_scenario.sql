-- Budget sheet rows tagged with their scenario and entry name.
SELECT id, account_number_pcg, 'Budget' AS version, '00-Budget' AS name FROM budget_plan
