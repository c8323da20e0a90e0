-- uses: split_measures
-- Forecast rows of the four statements dated before 2025-07-01, tagged with their statement table.
SELECT CASE statement WHEN 'Compte de résultats' THEN 'profit_and_loss' WHEN 'Trésorerie' THEN 'cash_flow'
                      WHEN 'Dette cumulée' THEN 'cumulative_debt' ELSE 'balance_sheet' END AS statement_table,
       *
FROM split_measures
WHERE statement IN ('Compte de résultats', 'Trésorerie', 'Dette cumulée', 'Bilan')
  AND version = 'Forecast' AND date < DATE '2025-07-01'
