-- uses: ledger
-- The ledger without Forecast rows dated before 2025-07-01.
SELECT * FROM ledger WHERE NOT coalesce(version = 'Forecast' AND date < DATE '2025-07-01', false)
