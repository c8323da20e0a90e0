-- uses: split_measures
-- Ledger rows of the statement 'Compte de résultats', amounts split by scenario.
SELECT * FROM split_measures WHERE statement = 'Compte de résultats'
