-- uses: ledger
-- The ledger with plan amounts rounded half-even to the cent from their shortest decimal text.
SELECT * REPLACE (
    CASE WHEN version IN ('Forecast', 'Budget') AND abs(balance) < 1e17
         THEN CAST(round_even(CAST(CAST(balance AS VARCHAR) AS DECIMAL(38, 21)), 2) AS DOUBLE)
         ELSE balance END AS balance)
FROM ledger
