-- uses: ledger
-- Ledger rows of the Actuals and Forecast scenarios.
SELECT * FROM ledger WHERE version IN ('Actuals', 'Forecast')
