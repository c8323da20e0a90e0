-- uses: split_measures
-- Ledger rows of the statement 'Dette cumulée', amounts split by scenario.
SELECT * FROM split_measures WHERE statement = 'Dette cumulée'
