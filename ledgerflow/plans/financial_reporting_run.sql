-- uses: scan_account_templates, ledger, split_measures
-- Row counts of the six published tables.
SELECT 'accounts' AS table_name, count(*) AS row_count FROM scan_account_templates
UNION ALL SELECT 'ledger', count(*) FROM ledger
UNION ALL SELECT 'profit_and_loss', count(*) FROM split_measures WHERE statement = 'Compte de résultats'
UNION ALL SELECT 'cash_flow', count(*) FROM split_measures WHERE statement = 'Trésorerie'
UNION ALL SELECT 'cumulative_debt', count(*) FROM split_measures WHERE statement = 'Dette cumulée'
UNION ALL SELECT 'balance_sheet', count(*) FROM split_measures WHERE statement = 'Bilan'
