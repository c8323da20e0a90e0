-- The forecast sheet with one row per sheet row and month column, empty cells kept.
WITH cells AS (FROM forecast_plan UNPIVOT INCLUDE NULLS (cell FOR period IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$'))))
SELECT id, statement, account_number_pcg, description,
       substr(period, 2, 4) || '-' || substr(period, 7, 2) || '-01' AS date,
       CASE WHEN isnan(cell) THEN NULL ELSE cell END AS balance
FROM cells
