-- uses: split_measures
-- Ledger rows of the statement 'Bilan', amounts split by scenario.
SELECT * FROM split_measures WHERE statement = 'Bilan'
