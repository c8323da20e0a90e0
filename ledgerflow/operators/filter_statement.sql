-- uses: ledger
-- Ledger rows of the off-balance statement.
SELECT * FROM ledger WHERE statement = 'Hors bilan'
