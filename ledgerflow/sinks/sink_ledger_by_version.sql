-- uses: ledger
-- The ledger, exactly.
SELECT * FROM ledger
