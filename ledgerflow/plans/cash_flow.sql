-- uses: split_measures
-- Ledger rows of the statement 'Trésorerie', amounts split by scenario.
SELECT * FROM split_measures WHERE statement = 'Trésorerie'
