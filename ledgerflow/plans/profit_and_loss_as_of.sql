-- uses: profit_and_loss
-- Profit and loss without Forecast rows dated before 2025-07-01.
SELECT * FROM profit_and_loss
WHERE NOT coalesce(version = 'Forecast' AND date < DATE '2025-07-01', false)
